SELECT record_id,
       CASE WHEN month("timestamp") IN (12, 1, 2) THEN 1 ELSE 0 END AS is_winter,
       CASE WHEN month("timestamp") IN (3, 4, 5) THEN 1 ELSE 0 END AS is_spring,
       CASE WHEN month("timestamp") IN (6, 7, 8) THEN 1 ELSE 0 END AS is_summer,
       CASE WHEN month("timestamp") IN (9, 10, 11) THEN 1 ELSE 0 END AS is_autumn
FROM ({series})
