SELECT datetime, target, hour(datetime) AS hour, isodow(datetime) - 1 AS day_of_week, month(datetime) AS month, dayofyear(datetime) AS day_of_year,
  CASE WHEN CAST(datetime AS DATE) IN (SELECT holiday_date FROM holiday_calendar WHERE division = 'england-and-wales') THEN 1 ELSE 0 END AS is_holiday,
  lag(target, 1) OVER o AS target_lag_1h, lag(target, 24) OVER o AS target_lag_24h, lag(target, 168) OVER o AS target_lag_168h,
  avg(target) OVER (o ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS target_ma_24h,
  avg(target) OVER (o ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) AS target_ma_168h
FROM (SELECT DISTINCT "timestamp" AS datetime, demand_mw AS target FROM ({operational}) WHERE "timestamp" IS NOT NULL)
WINDOW o AS (ORDER BY datetime, target NULLS FIRST)
