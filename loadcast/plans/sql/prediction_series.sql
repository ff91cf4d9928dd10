SELECT record_id, series_id, strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS datetime, predicted_demand
FROM ({naive})
