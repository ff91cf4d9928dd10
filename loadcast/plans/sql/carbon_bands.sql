SELECT datetime_from, carbon_intensity_forecast, carbon_intensity_actual,
  CASE WHEN carbon_intensity_actual < 200 THEN 1 ELSE 0 END AS carbon_intensity_actual_low,
  CASE WHEN carbon_intensity_actual >= 200 AND carbon_intensity_actual < 300 THEN 1 ELSE 0 END AS carbon_intensity_actual_medium,
  CASE WHEN carbon_intensity_actual >= 300 THEN 1 ELSE 0 END AS carbon_intensity_actual_high,
  CASE WHEN carbon_intensity_forecast < 200 THEN 1 ELSE 0 END AS carbon_intensity_forecast_low,
  CASE WHEN carbon_intensity_forecast >= 200 AND carbon_intensity_forecast < 300 THEN 1 ELSE 0 END AS carbon_intensity_forecast_medium,
  CASE WHEN carbon_intensity_forecast >= 300 THEN 1 ELSE 0 END AS carbon_intensity_forecast_high
FROM carbon_intensity
