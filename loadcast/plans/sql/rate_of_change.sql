SELECT record_id, series_id, "timestamp",
  ND - lag(ND, 1) OVER (PARTITION BY series_id ORDER BY "timestamp", fetched_at, record_id) AS demand_rate_1h
FROM ({series})
