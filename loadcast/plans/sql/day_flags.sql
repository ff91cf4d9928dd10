SELECT record_id,
       CASE WHEN isodow("timestamp") - 1 IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN isodow("timestamp") - 1 = 0 THEN 1 ELSE 0 END AS is_monday,
       CASE WHEN isodow("timestamp") - 1 = 4 THEN 1 ELSE 0 END AS is_friday
FROM ({series})
