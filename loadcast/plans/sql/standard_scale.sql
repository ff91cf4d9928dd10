WITH d AS ({lag_split}),
st AS (SELECT avg(demand_lag_1h) AS m1, stddev_pop(demand_lag_1h) AS s1, avg(demand_lag_24h) AS m24,
              stddev_pop(demand_lag_24h) AS s24, avg(demand_lag_168h) AS m168, stddev_pop(demand_lag_168h) AS s168
       FROM d WHERE split = 'train')
SELECT record_id,
  CASE WHEN s1 = 0 THEN demand_lag_1h - m1 ELSE (demand_lag_1h - m1) / s1 END AS demand_lag_1h_scaled,
  CASE WHEN s24 = 0 THEN demand_lag_24h - m24 ELSE (demand_lag_24h - m24) / s24 END AS demand_lag_24h_scaled,
  CASE WHEN s168 = 0 THEN demand_lag_168h - m168 ELSE (demand_lag_168h - m168) / s168 END AS demand_lag_168h_scaled
FROM d, st
