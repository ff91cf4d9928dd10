WITH parts AS (
  SELECT *, hour("timestamp") AS h, isodow("timestamp") - 1 AS d, month("timestamp") AS m FROM ({past_features})
), wide AS (
  SELECT series_id, split, CAST(date_trunc('week', "timestamp") AS DATE) AS week_start,
    CAST(h AS DOUBLE) AS hour, CAST(d AS DOUBLE) AS day_of_week, CAST(m AS DOUBLE) AS month, CAST(dayofyear("timestamp") AS DOUBLE) AS day_of_year,
    sin(2 * pi() * h / 24) AS hour_sin, cos(2 * pi() * h / 24) AS hour_cos, sin(2 * pi() * d / 7) AS dow_sin, cos(2 * pi() * d / 7) AS dow_cos,
    sin(2 * pi() * m / 12) AS month_sin, cos(2 * pi() * m / 12) AS month_cos,
    CAST(d >= 5 AS DOUBLE) AS is_weekend, CAST(h BETWEEN 9 AND 17 AND d < 5 AS DOUBLE) AS is_business_hours,
    CAST(h BETWEEN 7 AND 9 AS DOUBLE) AS is_peak_morning, CAST(h BETWEEN 17 AND 20 AS DOUBLE) AS is_peak_evening,
    CAST(m IN (12, 1, 2) AS DOUBLE) AS is_winter, CAST(m IN (6, 7, 8) AS DOUBLE) AS is_summer,
    CAST(CAST("timestamp" AS DATE) IN (SELECT holiday_date FROM holiday_calendar WHERE division = 'england-and-wales') AS DOUBLE) AS is_holiday,
    demand_lag_1h, demand_lag_24h, demand_lag_168h, demand_ma_24h, demand_ma_168h, target_to_daily_avg
  FROM parts
), tall AS (
  FROM wide UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (series_id, split, week_start))))
), training AS (
  SELECT series_id, feature, avg(x) AS training_mean, stddev_samp(x) AS training_std FROM tall WHERE split = 'train' GROUP BY ALL
)
SELECT *, abs(mean - training_mean) > training_std + 1e-9 AS drifted
FROM (SELECT series_id, week_start, feature, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std FROM tall GROUP BY ALL)
LEFT JOIN training USING (series_id, feature)
