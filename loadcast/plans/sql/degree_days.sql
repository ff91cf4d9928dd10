SELECT city, datetime, temperature_c,
       CASE WHEN temperature_c IS NOT NULL THEN greatest(18 - temperature_c, 0.0) END AS hdd,
       CASE WHEN temperature_c IS NOT NULL THEN greatest(temperature_c - 22, 0.0) END AS cdd
FROM weather_obs
