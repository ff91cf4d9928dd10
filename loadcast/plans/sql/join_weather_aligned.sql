WITH a AS (
  SELECT city, time_bucket(INTERVAL 30 MINUTE, datetime) AS slot,
         avg(temperature_c) AS temperature_c, avg(humidity_percent) AS humidity_percent,
         avg(pressure_hpa) AS pressure_hpa, avg(wind_speed_ms) AS wind_speed_ms, count(*) AS observations
  FROM (SELECT DISTINCT * FROM weather_obs) GROUP BY 1, 2
)
SELECT s.record_id, s.series_id, s."timestamp", ss.city, a.temperature_c, a.humidity_percent, a.pressure_hpa,
       a.wind_speed_ms, coalesce(a.observations, 0) AS observations
FROM ({series}) s
LEFT JOIN series_sites ss ON ss.series_id = s.series_id
LEFT JOIN a ON a.city = ss.city AND a.slot = s."timestamp"
