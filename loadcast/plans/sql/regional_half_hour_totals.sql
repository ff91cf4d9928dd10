WITH l AS (
  SELECT region, "timestamp", ND, row_number() OVER (PARTITION BY series_id, "timestamp"
                                                   ORDER BY fetched_at DESC, record_id DESC) AS k
  FROM ({series})
)
SELECT region, "timestamp", sum(ND) AS total_demand, count(*) AS series
FROM l WHERE k = 1 AND ND IS NOT NULL GROUP BY 1, 2
