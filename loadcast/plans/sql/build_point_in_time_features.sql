WITH rows AS (
  SELECT series_id, settlement_date, SETTLEMENT_PERIOD, CAST(settlement_date AS TIMESTAMP) - INTERVAL 12 HOUR AS issued_at, ND AS target
  FROM ({current_demand}) WHERE ND IS NOT NULL
), issues AS (SELECT DISTINCT series_id, settlement_date, issued_at FROM rows),
known AS (
  SELECT i.series_id, i.settlement_date, r.settlement_date AS day, r.SETTLEMENT_PERIOD AS period, r.ND
  FROM issues i JOIN ({clean}) r ON r.series_id = i.series_id AND r.fetched_at <= i.issued_at
    AND r.settlement_date BETWEEN i.settlement_date - 8 AND i.settlement_date - 2 AND r.SETTLEMENT_PERIOD IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY i.series_id, i.settlement_date, r.settlement_date, r.SETTLEMENT_PERIOD ORDER BY r.fetched_at DESC, r.record_id DESC) = 1
), weeks AS (SELECT series_id, settlement_date, avg(ND) AS week_mean, count(ND) AS week_values FROM known GROUP BY ALL)
SELECT r.*, a.ND AS demand_2d, b.ND AS demand_7d, week_mean, coalesce(week_values, 0) AS week_values
FROM rows r LEFT JOIN weeks USING (series_id, settlement_date)
LEFT JOIN known a ON a.series_id = r.series_id AND a.settlement_date = r.settlement_date AND a.day = r.settlement_date - 2 AND a.period = r.SETTLEMENT_PERIOD
LEFT JOIN known b ON b.series_id = r.series_id AND b.settlement_date = r.settlement_date AND b.day = r.settlement_date - 7 AND b.period = r.SETTLEMENT_PERIOD
