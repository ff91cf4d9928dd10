SELECT response_id,
  CASE WHEN regexp_matches(json_extract_string(e, '$.from'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z$')
       THEN timezone('UTC', try_strptime(json_extract_string(e, '$.from'), '%Y-%m-%dT%H:%MZ')) END AS datetime_from,
  CASE WHEN regexp_matches(json_extract_string(e, '$.to'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z$')
       THEN timezone('UTC', try_strptime(json_extract_string(e, '$.to'), '%Y-%m-%dT%H:%MZ')) END AS datetime_to,
  TRY_CAST(json_extract_string(e, '$.intensity.forecast') AS DOUBLE) AS carbon_intensity_forecast,
  TRY_CAST(json_extract_string(e, '$.intensity.actual') AS DOUBLE) AS carbon_intensity_actual,
  json_extract_string(e, '$.intensity.index') AS carbon_intensity_index
FROM (
  SELECT response_id, unnest(json_extract(body, '$.data[*]')) AS e
  FROM feed_responses
  WHERE source = 'carbon' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
)
