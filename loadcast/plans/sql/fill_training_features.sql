SELECT record_id, series_id, split,
  coalesce(demand_lag_1h, median(demand_lag_1h) FILTER (split = 'train') OVER ()) AS demand_lag_1h,
  coalesce(demand_lag_24h, median(demand_lag_24h) FILTER (split = 'train') OVER ()) AS demand_lag_24h,
  coalesce(demand_lag_168h, median(demand_lag_168h) FILTER (split = 'train') OVER ()) AS demand_lag_168h,
  coalesce(demand_ma_24h, median(demand_ma_24h) FILTER (split = 'train') OVER ()) AS demand_ma_24h,
  coalesce(demand_ma_168h, median(demand_ma_168h) FILTER (split = 'train') OVER ()) AS demand_ma_168h,
  coalesce(target_to_daily_avg, median(target_to_daily_avg) FILTER (split = 'train') OVER ()) AS target_to_daily_avg
FROM ({past_features}) WHERE ND IS NOT NULL
