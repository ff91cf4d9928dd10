SELECT record_id,
       CASE WHEN hour("timestamp") BETWEEN 9 AND 17 AND isodow("timestamp") - 1 NOT IN (5, 6) THEN 1 ELSE 0 END AS is_business_hours,
       CASE WHEN hour("timestamp") BETWEEN 7 AND 9 THEN 1 ELSE 0 END AS is_peak_morning,
       CASE WHEN hour("timestamp") BETWEEN 17 AND 20 THEN 1 ELSE 0 END AS is_peak_evening,
       CASE WHEN hour("timestamp") >= 22 OR hour("timestamp") <= 6 THEN 1 ELSE 0 END AS is_night
FROM ({series})
