SELECT record_id, series_id, "timestamp",
  stddev_samp(ND) OVER (PARTITION BY series_id ORDER BY "timestamp", fetched_at, record_id
                        ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS demand_std_24h
FROM ({series})
