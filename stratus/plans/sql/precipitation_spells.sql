-- Runs of consecutive wet hours per city.
WITH w AS (
  SELECT city, timezone('UTC', hour_start) AS hour_start, total_precipitation_mm,
         epoch(timezone('UTC', hour_start)) // 3600 - row_number() OVER (PARTITION BY city ORDER BY hour_start) AS run
  FROM hourly_weather WHERE total_precipitation_mm > 0
)
SELECT city, min(hour_start) AS spell_start, max(hour_start) AS spell_end, count(*) AS hours,
       sum(total_precipitation_mm) AS total_precipitation_mm
FROM w GROUP BY city, run
