WITH w AS (
  SELECT DISTINCT datetime, city, latitude, longitude, temperature_c AS temperature, humidity_percent AS humidity,
         pressure_hpa AS pressure, wind_speed_ms AS wind_speed, wind_direction_deg, cloud_cover_percent,
         weather_description, visibility_m
  FROM weather_obs
)
SELECT city, datetime, temperature, humidity, pressure, wind_speed,
  lag(temperature, 1) OVER o AS temperature_lag_1h, lag(temperature, 24) OVER o AS temperature_lag_24h,
  lag(humidity, 1) OVER o AS humidity_lag_1h, lag(humidity, 24) OVER o AS humidity_lag_24h,
  lag(pressure, 1) OVER o AS pressure_lag_1h, lag(pressure, 24) OVER o AS pressure_lag_24h,
  lag(wind_speed, 1) OVER o AS wind_speed_lag_1h, lag(wind_speed, 24) OVER o AS wind_speed_lag_24h
FROM w
WINDOW o AS (PARTITION BY city ORDER BY datetime, temperature ASC NULLS FIRST, humidity ASC NULLS FIRST,
             pressure ASC NULLS FIRST, wind_speed ASC NULLS FIRST)
