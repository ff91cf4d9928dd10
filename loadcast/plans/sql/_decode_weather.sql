-- Status-200 weather responses with the core measures, as twelve-field observations.
SELECT * FROM (
  SELECT response_id, fetched_at AS datetime, city,
    TRY_CAST(json_extract_string(body, '$.coord.lat') AS DOUBLE) AS latitude,
    TRY_CAST(json_extract_string(body, '$.coord.lon') AS DOUBLE) AS longitude,
    TRY_CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) AS temperature_c,
    TRY_CAST(json_extract_string(body, '$.main.humidity') AS DOUBLE) AS humidity_percent,
    TRY_CAST(json_extract_string(body, '$.main.pressure') AS DOUBLE) AS pressure_hpa,
    coalesce(TRY_CAST(json_extract_string(body, '$.wind.speed') AS DOUBLE), 0.0) AS wind_speed_ms,
    coalesce(TRY_CAST(json_extract_string(body, '$.wind.deg') AS DOUBLE), 0.0) AS wind_direction_deg,
    coalesce(TRY_CAST(json_extract_string(body, '$.clouds.all') AS DOUBLE), 0.0) AS cloud_cover_percent,
    json_extract_string(body, '$.weather[0].description') AS weather_description,
    coalesce(TRY_CAST(json_extract_string(body, '$.visibility') AS DOUBLE), 0.0) AS visibility_m
  FROM feed_responses
  WHERE source = 'weather' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
) WHERE temperature_c IS NOT NULL AND humidity_percent IS NOT NULL AND pressure_hpa IS NOT NULL
    AND weather_description IS NOT NULL
