SELECT city, datetime,
       CASE WHEN wind_speed_ms < 2 THEN 1 ELSE 0 END AS wind_calm,
       CASE WHEN wind_speed_ms > 15 THEN 1 ELSE 0 END AS wind_strong,
       CASE WHEN humidity_percent < 30 THEN 1 ELSE 0 END AS humidity_low,
       CASE WHEN humidity_percent > 80 THEN 1 ELSE 0 END AS humidity_high,
       CASE WHEN pressure_hpa < 1000 THEN 1 ELSE 0 END AS pressure_low,
       CASE WHEN pressure_hpa > 1020 THEN 1 ELSE 0 END AS pressure_high
FROM weather_obs
