-- One row per series and settlement period: the record fetched last.
SELECT * EXCLUDE (place) FROM (
  SELECT series_id, settlement_date, SETTLEMENT_PERIOD, record_id, region, ND, TSD, ENGLAND_WALES_DEMAND, fetched_at,
         min(fetched_at) OVER k AS first_fetched_at, count(*) OVER k - 1 AS revisions,
         row_number() OVER (PARTITION BY series_id, settlement_date, SETTLEMENT_PERIOD ORDER BY fetched_at DESC, record_id DESC) AS place
  FROM (SELECT DISTINCT * FROM ({clean}) WHERE settlement_date IS NOT NULL AND SETTLEMENT_PERIOD IS NOT NULL)
  WINDOW k AS (PARTITION BY series_id, settlement_date, SETTLEMENT_PERIOD)
) WHERE place = 1
