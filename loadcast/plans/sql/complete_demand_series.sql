WITH known AS (
  SELECT series_id, utc_start, arg_max(ND, (fetched_at, record_id)) AS demand FROM ({readings}) GROUP BY ALL
), pairs AS (
  SELECT series_id, utc_start AS after, demand AS later, lag(utc_start) OVER s AS before, lag(demand) OVER s AS earlier
  FROM known WINDOW s AS (PARTITION BY series_id ORDER BY utc_start)
), missing AS (
  SELECT series_id, unnest(generate_series(before + INTERVAL 30 MINUTE, after - INTERVAL 30 MINUTE, INTERVAL 30 MINUTE)) AS utc_start, before, after, earlier, later
  FROM pairs WHERE after - before <= INTERVAL 168 HOUR
)
SELECT series_id, utc_start, demand, 'actual' AS method FROM known
UNION ALL
SELECT m.series_id, m.utc_start,
       coalesce((a.demand + b.demand) / 2, a.demand, b.demand, earlier + (later - earlier) * (epoch(m.utc_start) - epoch(before)) / (epoch(after) - epoch(before))),
       CASE WHEN a.demand IS NULL AND b.demand IS NULL THEN 'line' ELSE 'week' END
FROM missing m LEFT JOIN known a ON a.series_id = m.series_id AND a.utc_start = m.utc_start - INTERVAL 168 HOUR
LEFT JOIN known b ON b.series_id = m.series_id AND b.utc_start = m.utc_start + INTERVAL 168 HOUR
