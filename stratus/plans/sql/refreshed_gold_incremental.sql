-- Gold after recomputing only the hours touched by Silver rows collected since the last run (run time left NULL).
WITH last_run AS (SELECT max(updated_at) AS t FROM hourly_weather),
touched AS (
  SELECT DISTINCT city, date_trunc('hour', timezone('UTC', observed_at)) AS hour_start
  FROM silver_weather WHERE collected_at IS NULL OR collected_at > (SELECT t FROM last_run)
), r AS (
  SELECT s.city, min(display_name) AS display_name, date_trunc('hour', timezone('UTC', observed_at)) AS hour_start,
         avg(temperature_c) AS avg_temperature_c, min(temperature_c) AS min_temperature_c,
         max(temperature_c) AS max_temperature_c, avg(relative_humidity_pct) AS avg_humidity_pct,
         sum(coalesce(precipitation_mm, 0)) AS total_precipitation_mm, avg(wind_speed_kmh) AS avg_wind_speed_kmh,
         max(wind_speed_kmh) AS max_wind_speed_kmh, count(*) AS records_count, CAST(NULL AS TIMESTAMP) AS updated_at
  FROM silver_weather s
  WHERE EXISTS (SELECT 1 FROM touched t WHERE t.city = s.city
                AND t.hour_start = date_trunc('hour', timezone('UTC', s.observed_at)))
  GROUP BY s.city, date_trunc('hour', timezone('UTC', observed_at))
)
SELECT * FROM r
UNION ALL
SELECT city, display_name, timezone('UTC', hour_start), avg_temperature_c, min_temperature_c, max_temperature_c,
       avg_humidity_pct, total_precipitation_mm, avg_wind_speed_kmh, max_wind_speed_kmh, records_count,
       timezone('UTC', updated_at)
FROM hourly_weather g
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.city = g.city AND r.hour_start = timezone('UTC', g.hour_start))
