-- How far streamed observations differ from archive values for the same city and time.
WITH long AS (
  SELECT city, observed_at, measure, value, coalesce(regexp_matches(source_file, '(^|/)backfill-[^/]*$'), false) AS archived
  FROM (SELECT city, observed_at, source_file, temperature_c, relative_humidity_pct, precipitation_mm, wind_speed_kmh FROM silver_weather)
  UNPIVOT (value FOR measure IN (temperature_c, relative_humidity_pct, precipitation_mm, wind_speed_kmh))
  WHERE city IS NOT NULL AND isfinite(value) AND NOT (measure = 'temperature_c' AND value NOT BETWEEN -100 AND 70)
), pairs AS (
  SELECT city, measure, avg(value) FILTER (NOT archived) AS streamed, avg(value) FILTER (archived) AS archive
  FROM long GROUP BY city, measure, observed_at
)
SELECT city, measure, count(*) AS pairs, avg(streamed) AS stream_mean, avg(archive) AS archive_mean,
       avg(abs(streamed - archive)) AS mean_abs_difference
FROM pairs WHERE streamed IS NOT NULL AND archive IS NOT NULL GROUP BY city, measure
