SELECT response_id, settlementDate, "time",
  CASE WHEN regexp_matches(settlementPeriod, '^[0-9]+$') THEN TRY_CAST(settlementPeriod AS INTEGER) END AS settlementPeriod,
  CASE WHEN regexp_matches("value", '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST("value" AS DOUBLE) END AS "value",
  CASE WHEN regexp_matches(settlementDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
       THEN TRY_CAST(split_part(settlementDate, '-', 1) || '-' || lpad(split_part(settlementDate, '-', 2), 2, '0')
                     || '-' || lpad(split_part(settlementDate, '-', 3), 2, '0') AS DATE) END AS settlement_date,
  CASE WHEN regexp_matches("time", '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
       THEN try_strptime("time", '%Y-%m-%dT%H:%M:%SZ') END AS "timestamp",
  CASE WHEN regexp_matches("value", '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST("value" AS DOUBLE) END AS demand_mw
FROM ({decode_operational})
