SELECT series_id, record_id, "timestamp", ND, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY series_id ORDER BY "timestamp", fetched_at, record_id) AS INTEGER) AS rank
  FROM ({series})
) WHERE rank <= 5
