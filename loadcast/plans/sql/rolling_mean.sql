SELECT record_id, series_id, "timestamp",
  avg(ND) OVER (o ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS demand_ma_24h,
  avg(ND) OVER (o ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) AS demand_ma_168h
FROM ({series})
WINDOW o AS (PARTITION BY series_id ORDER BY "timestamp", fetched_at, record_id)
