SELECT s.record_id, m.temperature, m.humidity, m.pressure, m.wind_speed, m.hdd, m.cdd
FROM ({series}) s,
  (SELECT avg(temperature_c) AS temperature, avg(humidity_percent) AS humidity, avg(pressure_hpa) AS pressure,
          avg(wind_speed_ms) AS wind_speed,
          avg(CASE WHEN temperature_c IS NOT NULL THEN greatest(18 - temperature_c, 0.0) END) AS hdd,
          avg(CASE WHEN temperature_c IS NOT NULL THEN greatest(temperature_c - 22, 0.0) END) AS cdd
   FROM (SELECT DISTINCT * FROM weather_obs)) m
