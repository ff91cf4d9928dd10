SELECT record_id, series_id, "timestamp",
       CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month,
       CAST(day("timestamp") AS INTEGER) AS day, CAST(hour("timestamp") AS INTEGER) AS hour,
       CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week, CAST(dayofyear("timestamp") AS INTEGER) AS day_of_year,
       CAST(weekofyear("timestamp") AS INTEGER) AS week_of_year, CAST(quarter("timestamp") AS INTEGER) AS quarter
FROM ({series})
