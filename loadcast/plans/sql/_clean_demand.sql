-- Typed demand rows: strict date, trimmed integer period, trimmed plain decimals, naive settlement time.
SELECT record_id, series_id, region, settlement_date, SETTLEMENT_PERIOD, ND, TSD, ENGLAND_WALES_DEMAND,
       EMBEDDED_WIND_GENERATION, EMBEDDED_SOLAR_GENERATION, fetched_at,
       CAST(settlement_date AS TIMESTAMP) + to_minutes(CAST((SETTLEMENT_PERIOD - 1) * 30 AS BIGINT)) AS "timestamp"
FROM (
  SELECT record_id, series_id, region,
    CASE WHEN regexp_matches(SETTLEMENT_DATE, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
         THEN TRY_CAST(split_part(SETTLEMENT_DATE, '-', 1) || '-' || lpad(split_part(SETTLEMENT_DATE, '-', 2), 2, '0')
                       || '-' || lpad(split_part(SETTLEMENT_DATE, '-', 3), 2, '0') AS DATE) END AS settlement_date,
    CASE WHEN regexp_matches(regexp_replace(SETTLEMENT_PERIOD, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(SETTLEMENT_PERIOD, '^\s+|\s+$', '', 'g') AS INTEGER) END AS SETTLEMENT_PERIOD,
    CASE WHEN regexp_matches(regexp_replace(ND, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN TRY_CAST(regexp_replace(ND, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ND,
    CASE WHEN regexp_matches(regexp_replace(TSD, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN TRY_CAST(regexp_replace(TSD, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS TSD,
    CASE WHEN regexp_matches(regexp_replace(ENGLAND_WALES_DEMAND, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN TRY_CAST(regexp_replace(ENGLAND_WALES_DEMAND, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ENGLAND_WALES_DEMAND,
    EMBEDDED_WIND_GENERATION, EMBEDDED_SOLAR_GENERATION, fetched_at
  FROM demand_records
)
