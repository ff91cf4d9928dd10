SELECT record_id, series_id, "timestamp", split FROM ({lag_split})
