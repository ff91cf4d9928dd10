{decode_weather}
