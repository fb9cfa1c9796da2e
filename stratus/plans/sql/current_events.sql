-- Observation events from usable current-conditions responses of catalog locations (collection time as request time).
WITH ok AS (
  SELECT c.location, c.requested_at, c.body, l.display_name, l.latitude, l.longitude
  FROM current_responses c JOIN locations l ON l.name = c.location
  WHERE c.status = 200 AND coalesce(try(json_valid(c.body)), false) AND try(json_type(c.body)) = 'OBJECT'
    AND json_type(c.body, '$.current.time') = 'VARCHAR'
), m AS (
  SELECT *, json_extract_string(body, '$.current.time') AS t FROM ok
)
SELECT location AS key, sha256(location || '|' || t) AS event_id, location AS city, display_name, latitude, longitude,
       t AS observed_at, strftime(timezone('UTC', requested_at), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS collected_at,
       CASE WHEN json_type(body, '$.current.temperature_2m') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.current.temperature_2m') AS DOUBLE) END AS temperature_c,
       CASE WHEN json_type(body, '$.current.relative_humidity_2m') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.current.relative_humidity_2m') AS DOUBLE) END AS relative_humidity_pct,
       CASE WHEN json_type(body, '$.current.apparent_temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.current.apparent_temperature') AS DOUBLE) END AS apparent_temperature_c,
       CASE WHEN json_type(body, '$.current.precipitation') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.current.precipitation') AS DOUBLE) END AS precipitation_mm,
       CASE WHEN json_type(body, '$.current.rain') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.current.rain') AS DOUBLE) END AS rain_mm,
       CASE WHEN json_type(body, '$.current.weather_code') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.current.weather_code') AS DOUBLE) END AS weather_code,
       CASE WHEN json_type(body, '$.current.cloud_cover') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.current.cloud_cover') AS DOUBLE) END AS cloud_cover_pct,
       CASE WHEN json_type(body, '$.current.surface_pressure') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.current.surface_pressure') AS DOUBLE) END AS surface_pressure_hpa,
       CASE WHEN json_type(body, '$.current.wind_speed_10m') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.current.wind_speed_10m') AS DOUBLE) END AS wind_speed_kmh,
       CASE WHEN json_type(body, '$.current.wind_direction_10m') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.current.wind_direction_10m') AS DOUBLE) END AS wind_direction_deg
FROM m
