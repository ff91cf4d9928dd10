SELECT *, CAST(NULL AS BIGINT) AS response_id FROM weather_obs
UNION ALL
SELECT datetime, city, latitude, longitude, temperature_c, humidity_percent, pressure_hpa, wind_speed_ms,
       wind_direction_deg, cloud_cover_percent, weather_description, visibility_m, response_id
FROM ({decode_weather})
