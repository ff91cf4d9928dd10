WITH rows_of AS (
  SELECT 'neso_demand' AS source, "timestamp" AS t FROM ({typed_pages})
  WHERE settlement_date BETWEEN DATE '1900-01-01' AND DATE '2999-12-31'
  UNION ALL SELECT 'elexon_demand', "timestamp" FROM ({operational})
  UNION ALL SELECT 'weather', datetime FROM ({decode_weather})
  UNION ALL SELECT 'carbon', timezone('UTC', datetime_from) FROM ({decode_carbon})
), totals AS (
  SELECT r.source, coalesce(f.records, 0) AS records, r.requests, f.first_time, f.last_time
  FROM (SELECT source, count(*) AS requests FROM feed_responses WHERE source IS NOT NULL GROUP BY source) r
  LEFT JOIN (SELECT source, count(*) AS records, min(t) AS first_time, max(t) AS last_time FROM rows_of GROUP BY source) f
    ON f.source = r.source
)
SELECT source, CASE WHEN records > 0 THEN 'success' ELSE 'failed' END AS status, records, requests, first_time, last_time
FROM (
  SELECT * FROM totals
  UNION ALL SELECT 'total', coalesce(sum(records), 0), coalesce(sum(requests), 0), min(first_time), max(last_time) FROM totals
)
