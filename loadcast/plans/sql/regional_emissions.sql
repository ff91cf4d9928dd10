WITH intensity AS (
  SELECT datetime_from, coalesce(avg(carbon_intensity_actual), avg(carbon_intensity_forecast)) AS g
  FROM (SELECT DISTINCT * FROM carbon_intensity) GROUP BY datetime_from
)
SELECT region, settlement_date, sum(ND * 0.5) AS energy_mwh, coalesce(sum(ND * 0.5) FILTER (g IS NOT NULL), 0) AS covered_mwh,
       sum(ND * 0.5 * g / 1000) AS emissions_t
FROM ({current_demand}) d LEFT JOIN intensity i
  ON i.datetime_from = timezone('Europe/London', CAST(settlement_date AS TIMESTAMP)) + to_minutes(CAST((SETTLEMENT_PERIOD - 1) * 30 AS BIGINT))
WHERE ND IS NOT NULL GROUP BY region, settlement_date
