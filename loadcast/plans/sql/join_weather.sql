SELECT s.record_id, s.series_id, s."timestamp", ss.city, w.temperature_c, w.humidity_percent, w.pressure_hpa,
       w.wind_speed_ms
FROM ({series}) s
LEFT JOIN series_sites ss ON ss.series_id = s.series_id
LEFT JOIN weather_obs w ON w.city = ss.city AND w.datetime = s."timestamp"
