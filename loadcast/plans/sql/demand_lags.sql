SELECT record_id, series_id, "timestamp", ND,
  lag(ND, 1) OVER o AS demand_lag_1h, lag(ND, 24) OVER o AS demand_lag_24h, lag(ND, 168) OVER o AS demand_lag_168h
FROM ({series})
WINDOW o AS (PARTITION BY series_id ORDER BY "timestamp", fetched_at, record_id)
