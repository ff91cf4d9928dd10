SELECT *, CAST(year(settlement_date) AS INTEGER) AS year, CAST(month(settlement_date) AS INTEGER) AS month,
       CAST(day(settlement_date) AS INTEGER) AS day
FROM ({clean})
