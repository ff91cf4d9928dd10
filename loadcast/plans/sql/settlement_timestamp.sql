SELECT record_id, series_id, settlement_date, SETTLEMENT_PERIOD, "timestamp",
       timezone('Europe/London', CAST(settlement_date AS TIMESTAMP))
         + to_minutes(CAST((SETTLEMENT_PERIOD - 1) * 30 AS BIGINT)) AS utc_start
FROM ({clean})
