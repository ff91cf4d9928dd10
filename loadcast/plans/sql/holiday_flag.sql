SELECT s.record_id,
       CASE WHEN EXISTS (SELECT 1 FROM holiday_calendar h WHERE h.division = 'england-and-wales'
                         AND h.holiday_date = CAST(s."timestamp" AS DATE)) THEN 1 ELSE 0 END AS is_holiday
FROM ({series}) s
