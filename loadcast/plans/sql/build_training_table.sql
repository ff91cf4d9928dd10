-- Features come from earlier rows of the series; gaps take the series' exact median.
SELECT f.*, "timestamp" AS datetime, CAST("timestamp" AS DATE) AS timestamp_date, ND AS target,
  hour("timestamp") AS hour, isodow("timestamp") - 1 AS day_of_week, month("timestamp") AS month, dayofyear("timestamp") AS day_of_year,
  sin(2 * pi() * hour("timestamp") / 24.0) AS hour_sin, cos(2 * pi() * hour("timestamp") / 24.0) AS hour_cos,
  sin(2 * pi() * (isodow("timestamp") - 1) / 7.0) AS dow_sin, cos(2 * pi() * (isodow("timestamp") - 1) / 7.0) AS dow_cos,
  sin(2 * pi() * month("timestamp") / 12.0) AS month_sin, cos(2 * pi() * month("timestamp") / 12.0) AS month_cos,
  CAST(isodow("timestamp") > 5 AS INTEGER) AS is_weekend,
  CAST(isodow("timestamp") <= 5 AND hour("timestamp") BETWEEN 9 AND 17 AS INTEGER) AS is_business_hours,
  CAST(hour("timestamp") BETWEEN 7 AND 9 AS INTEGER) AS is_peak_morning,
  CAST(hour("timestamp") BETWEEN 17 AND 20 AS INTEGER) AS is_peak_evening,
  CAST(month("timestamp") IN (12, 1, 2) AS INTEGER) AS is_winter, CAST(month("timestamp") IN (6, 7, 8) AS INTEGER) AS is_summer,
  CAST(CAST("timestamp" AS DATE) IN (SELECT holiday_date FROM holiday_calendar
                                     WHERE division = 'england-and-wales' AND holiday_date IS NOT NULL) AS INTEGER) AS is_holiday,
  w.*, c.*,
  coalesce(demand_lag_1h, median(demand_lag_1h) OVER s) AS target_lag_1h,
  coalesce(demand_lag_24h, median(demand_lag_24h) OVER s) AS target_lag_24h,
  coalesce(demand_lag_168h, median(demand_lag_168h) OVER s) AS target_lag_168h,
  coalesce(demand_ma_24h, median(demand_ma_24h) OVER s) AS target_ma_24h,
  coalesce(demand_ma_168h, median(demand_ma_168h) OVER s) AS target_ma_168h,
  coalesce(ratio, median(ratio) OVER s) AS target_to_daily_avg
FROM (SELECT * EXCLUDE (target_to_daily_avg, known, n, split), target_to_daily_avg AS ratio FROM ({past_features})) f,
  (SELECT avg(temperature_c) AS temperature, avg(humidity_percent) AS humidity, avg(pressure_hpa) AS pressure, avg(wind_speed_ms) AS wind_speed,
          avg(CASE WHEN temperature_c IS NOT NULL THEN greatest(18 - temperature_c, 0.0) END) AS hdd,
          avg(CASE WHEN temperature_c IS NOT NULL THEN greatest(temperature_c - 22, 0.0) END) AS cdd
   FROM (SELECT DISTINCT * FROM weather_obs)) w,
  (SELECT avg(carbon_intensity_forecast) AS carbon_intensity_forecast, avg(carbon_intensity_actual) AS carbon_intensity_actual
   FROM (SELECT DISTINCT * FROM carbon_intensity)) c
WINDOW s AS (PARTITION BY series_id)
