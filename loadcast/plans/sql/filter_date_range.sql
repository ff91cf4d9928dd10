SELECT * FROM demand_records
WHERE regexp_matches(SETTLEMENT_DATE, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
  AND TRY_CAST(split_part(SETTLEMENT_DATE, '-', 1) || '-' || lpad(split_part(SETTLEMENT_DATE, '-', 2), 2, '0')
               || '-' || lpad(split_part(SETTLEMENT_DATE, '-', 3), 2, '0') AS DATE)
      BETWEEN DATE '2024-03-25' AND DATE '2024-04-07'
