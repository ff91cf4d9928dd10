-- Status-200 operational-demand responses, one row per data element, values as text.
SELECT response_id,
  json_extract_string(e, '$.settlementDate') AS settlementDate,
  json_extract_string(e, '$.time') AS "time",
  json_extract_string(e, '$.settlementPeriod') AS settlementPeriod,
  json_extract_string(e, '$.value') AS "value"
FROM (
  SELECT response_id, unnest(json_extract(body, '$.data[*]')) AS e
  FROM feed_responses
  WHERE source = 'elexon_demand' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
)
