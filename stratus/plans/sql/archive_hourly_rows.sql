-- Usable archive responses flattened to one row per hour.
WITH u AS (
  SELECT a.location, timezone('UTC', a.requested_at) AS requested_at, a.hourly, l.display_name, l.latitude, l.longitude
  FROM archive_responses a JOIN locations l ON l.name = a.location
  WHERE a.status = 200 AND a.hourly IS NOT NULL
), p AS (
  SELECT *, unnest(range(0, len(hourly.time))) AS position FROM u
)
SELECT location AS city, requested_at, CAST(position AS INTEGER) AS position,
       sha256(location || '|' || hourly.time[position + 1]) AS event_id,
       display_name, latitude, longitude,
       try_strptime(hourly.time[position + 1], '%Y-%m-%dT%H:%M') AS observed_at,
       hourly.temperature_2m[position + 1] AS temperature_c,
       hourly.relative_humidity_2m[position + 1] AS relative_humidity_pct,
       hourly.apparent_temperature[position + 1] AS apparent_temperature_c,
       hourly.precipitation[position + 1] AS precipitation_mm,
       hourly.rain[position + 1] AS rain_mm,
       CAST(hourly.weather_code[position + 1] AS DOUBLE) AS weather_code,
       hourly.cloud_cover[position + 1] AS cloud_cover_pct,
       hourly.surface_pressure[position + 1] AS surface_pressure_hpa,
       hourly.wind_speed_10m[position + 1] AS wind_speed_kmh,
       hourly.wind_direction_10m[position + 1] AS wind_direction_deg,
       CAST(try_strptime(hourly.time[position + 1], '%Y-%m-%dT%H:%M') AS DATE) AS observation_date
FROM p
