-- Persistence forecast: the previous row's demand in series order.
SELECT * FROM (
  SELECT record_id, series_id, region, "timestamp", fetched_at, ND AS actual,
         lag(ND, 1) OVER (PARTITION BY series_id ORDER BY "timestamp", fetched_at, record_id) AS predicted_demand
  FROM ({series})
) WHERE predicted_demand IS NOT NULL
