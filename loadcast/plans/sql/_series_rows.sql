-- Series rows: distinct typed rows that have a settlement time.
SELECT DISTINCT * FROM ({clean}) WHERE "timestamp" IS NOT NULL
