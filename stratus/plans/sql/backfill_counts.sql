-- Rows written by a backfill per city-day, per city and in total.
WITH b AS (
WITH u AS (
  SELECT DISTINCT a.location, a.start_date, a.end_date, timezone('UTC', a.requested_at) AS requested_at, a.hourly,
         l.display_name, l.latitude, l.longitude
  FROM archive_responses a JOIN locations l ON l.name = a.location
  WHERE a.status = 200 AND a.hourly IS NOT NULL
), r AS (
  SELECT *, row_number() OVER () AS rid FROM u
), p AS (
  SELECT r.*, unnest(range(0, len(hourly.time))) AS position FROM r
), rows AS (
  SELECT location AS city, rid, requested_at, hourly.time[position + 1] AS t,
         try_strptime(hourly.time[position + 1], '%Y-%m-%dT%H:%M') AS observed_at,
         display_name, latitude, longitude, hourly, position
  FROM p
), win AS (
  SELECT city, CAST(observed_at AS DATE) AS d, arg_max(rid, requested_at) AS rid
  FROM rows WHERE observed_at IS NOT NULL GROUP BY ALL
)
SELECT sha256(rows.city || '|' || t) AS event_id, rows.city, display_name, latitude, longitude, observed_at,
       requested_at AS collected_at,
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
       CAST(observed_at AS DATE) AS observation_date,
       'observation_date=' || CAST(CAST(observed_at AS DATE) AS VARCHAR) || '/backfill-' || rows.city || '.parquet' AS source_file
FROM rows JOIN win ON win.city = rows.city AND win.d = CAST(rows.observed_at AS DATE) AND win.rid = rows.rid
)
SELECT city, observation_date, count(*) AS rows_written FROM b GROUP BY ROLLUP (city, observation_date)
