SELECT series_id, CAST(hour("timestamp") AS INTEGER) AS hour, avg(predicted_demand) AS average_demand,
       count(*) AS predictions
FROM ({naive}) GROUP BY 1, 2
