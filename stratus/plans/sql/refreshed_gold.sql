-- Gold after a full refresh: the rollup of all Silver plus stored hours it does not cover (run time left NULL).
WITH r AS (
  SELECT city, min(display_name) AS display_name, date_trunc('hour', timezone('UTC', observed_at)) AS hour_start,
         avg(temperature_c) AS avg_temperature_c, min(temperature_c) AS min_temperature_c,
         max(temperature_c) AS max_temperature_c, avg(relative_humidity_pct) AS avg_humidity_pct,
         sum(coalesce(precipitation_mm, 0)) AS total_precipitation_mm, avg(wind_speed_kmh) AS avg_wind_speed_kmh,
         max(wind_speed_kmh) AS max_wind_speed_kmh, count(*) AS records_count, CAST(NULL AS TIMESTAMP) AS updated_at
  FROM silver_weather GROUP BY city, date_trunc('hour', timezone('UTC', observed_at))
)
SELECT * FROM r
UNION ALL
SELECT city, display_name, timezone('UTC', hour_start), avg_temperature_c, min_temperature_c, max_temperature_c,
       avg_humidity_pct, total_precipitation_mm, avg_wind_speed_kmh, max_wind_speed_kmh, records_count,
       timezone('UTC', updated_at)
FROM hourly_weather g
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.city = g.city AND r.hour_start = timezone('UTC', g.hour_start))
