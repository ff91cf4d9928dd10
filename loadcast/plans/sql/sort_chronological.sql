SELECT row_number() OVER (ORDER BY "timestamp" ASC NULLS LAST, series_id, fetched_at, record_id) AS position,
       record_id, series_id, "timestamp", fetched_at
FROM ({clean})
