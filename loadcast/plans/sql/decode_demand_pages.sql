WITH r AS (
  SELECT response_id, fetched_at, unnest(json_extract(body, '$.result.records[*]')) AS rec
  FROM feed_responses
  WHERE source = 'neso_demand' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT response_id, fetched_at,
  CASE WHEN regexp_matches(json_extract_string(rec, '$._id'), '^[+-]?[0-9]+(\.0*)?$')
       THEN TRY_CAST(regexp_extract(json_extract_string(rec, '$._id'), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS record_id,
  json_extract_string(rec, '$.SETTLEMENT_DATE') AS SETTLEMENT_DATE,
  json_extract_string(rec, '$.SETTLEMENT_PERIOD') AS SETTLEMENT_PERIOD,
  json_extract_string(rec, '$.ND') AS ND,
  json_extract_string(rec, '$.TSD') AS TSD,
  json_extract_string(rec, '$.ENGLAND_WALES_DEMAND') AS ENGLAND_WALES_DEMAND,
  json_extract_string(rec, '$.EMBEDDED_WIND_GENERATION') AS EMBEDDED_WIND_GENERATION,
  json_extract_string(rec, '$.EMBEDDED_SOLAR_GENERATION') AS EMBEDDED_SOLAR_GENERATION
FROM r
