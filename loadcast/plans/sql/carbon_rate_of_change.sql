WITH c AS (SELECT DISTINCT * FROM carbon_intensity)
SELECT datetime_from, carbon_intensity_forecast, carbon_intensity_actual,
  carbon_intensity_actual - lag(carbon_intensity_actual) OVER o AS carbon_intensity_actual_rate_1h,
  carbon_intensity_forecast - lag(carbon_intensity_forecast) OVER o AS carbon_intensity_forecast_rate_1h
FROM c
WINDOW o AS (ORDER BY datetime_from, carbon_intensity_actual ASC NULLS FIRST, carbon_intensity_forecast ASC NULLS FIRST)
