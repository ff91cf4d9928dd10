SELECT s.record_id, m.carbon_intensity_forecast, m.carbon_intensity_actual
FROM ({series}) s,
     (SELECT avg(carbon_intensity_forecast) AS carbon_intensity_forecast, avg(carbon_intensity_actual) AS carbon_intensity_actual
      FROM (SELECT DISTINCT * FROM carbon_intensity)) m
