SELECT city, datetime, temperature_c,
       CASE WHEN temperature_c < 0 THEN 1 ELSE 0 END AS temp_extreme_cold,
       CASE WHEN temperature_c > 30 THEN 1 ELSE 0 END AS temp_extreme_hot,
       CASE WHEN temperature_c BETWEEN 18 AND 22 THEN 1 ELSE 0 END AS temp_comfortable
FROM weather_obs
