-- The lag design with its per-series time split.
SELECT *, CASE WHEN rn > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY "timestamp", fetched_at, record_id) AS rn,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM (
    SELECT *, lag(ND, 1) OVER o AS demand_lag_1h, lag(ND, 24) OVER o AS demand_lag_24h,
           lag(ND, 168) OVER o AS demand_lag_168h
    FROM ({series})
    WINDOW o AS (PARTITION BY series_id ORDER BY "timestamp", fetched_at, record_id)
  ) WHERE ND IS NOT NULL AND demand_lag_1h IS NOT NULL AND demand_lag_24h IS NOT NULL AND demand_lag_168h IS NOT NULL
)
