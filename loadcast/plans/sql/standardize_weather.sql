SELECT datetime, city, latitude, longitude, temperature_c AS temperature, humidity_percent AS humidity,
       pressure_hpa AS pressure, wind_speed_ms AS wind_speed, wind_direction_deg, cloud_cover_percent,
       weather_description, visibility_m
FROM weather_obs
