WITH readings AS (SELECT s.region, r.series_id, settlement_date, SETTLEMENT_PERIOD, ND FROM ({readings}) r JOIN series_sites s USING (series_id)),
totals AS (SELECT region, settlement_date, SETTLEMENT_PERIOD, round(sum(ND), 3) AS total FROM readings GROUP BY ALL),
peaks AS (SELECT * FROM totals QUALIFY row_number() OVER (PARTITION BY region ORDER BY total DESC, settlement_date, SETTLEMENT_PERIOD) = 1),
own AS (
  SELECT *, count(*) OVER (PARTITION BY series_id) AS readings, avg(ND) OVER (PARTITION BY series_id) AS mean FROM readings
  QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ND DESC, settlement_date, SETTLEMENT_PERIOD) = 1
)
SELECT s.series_id, s.region, s.capacity_mw, coalesce(o.readings, 0) AS readings, o.ND AS peak_mw, o.settlement_date AS peak_date, o.SETTLEMENT_PERIOD AS peak_period,
       CASE WHEN o.ND > 0 THEN mean / o.ND END AS load_factor, CASE WHEN s.capacity_mw > 0 THEN o.ND / s.capacity_mw END AS utilisation, t.ND AS at_regional_peak_mw
FROM series_sites s LEFT JOIN own o USING (series_id) LEFT JOIN peaks p ON p.region = s.region
LEFT JOIN readings t ON t.series_id = s.series_id AND t.settlement_date = p.settlement_date AND t.SETTLEMENT_PERIOD = p.SETTLEMENT_PERIOD
