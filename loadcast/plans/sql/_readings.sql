-- Current rows with known demand, and the true instant at which their period starts.
SELECT *, timezone('Europe/London', CAST(settlement_date AS TIMESTAMP)) + to_minutes(CAST((SETTLEMENT_PERIOD - 1) * 30 AS BIGINT)) AS utc_start
FROM ({current_demand}) WHERE ND IS NOT NULL
