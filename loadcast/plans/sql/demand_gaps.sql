SELECT series_id, before + INTERVAL 30 MINUTE AS gap_start, utc_start - INTERVAL 30 MINUTE AS gap_end,
       (epoch(utc_start) - epoch(before)) / 1800 - 1 AS periods_missing
FROM (
  SELECT series_id, utc_start, lag(utc_start) OVER (PARTITION BY series_id ORDER BY utc_start) AS before
  FROM (SELECT DISTINCT series_id, timezone('Europe/London', CAST(settlement_date AS TIMESTAMP))
                 + to_minutes(CAST((SETTLEMENT_PERIOD - 1) * 30 AS BIGINT)) AS utc_start FROM ({series}))
) WHERE utc_start > before + INTERVAL 30 MINUTE
