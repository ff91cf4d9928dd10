-- Series rows with the features of the rows before them; split marks rows with known demand.
SELECT p.*, CASE WHEN ND IS NULL THEN NULL WHEN known > n - ceil(n / 5) THEN 'test' ELSE 'train' END AS split FROM (
  SELECT *, count(ND) OVER (o ROWS UNBOUNDED PRECEDING) AS known, count(ND) OVER (PARTITION BY series_id) AS n,
         lag(ND, 1) OVER o AS demand_lag_1h, lag(ND, 24) OVER o AS demand_lag_24h, lag(ND, 168) OVER o AS demand_lag_168h,
         avg(ND) OVER (o ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS demand_ma_24h,
         avg(ND) OVER (o ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS demand_ma_168h,
         lag(ND, 1) OVER o / (avg(ND) OVER (o ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) + 0.000001) AS target_to_daily_avg
  FROM ({series}) WINDOW o AS (PARTITION BY series_id ORDER BY "timestamp", fetched_at, record_id)
) p
