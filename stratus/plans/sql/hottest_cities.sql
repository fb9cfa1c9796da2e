-- Three hottest cities of each day.
WITH p AS (
  SELECT CAST(timezone('UTC', hour_start) AS DATE) AS day, city, max(max_temperature_c) AS peak_temperature_c
  FROM hourly_weather WHERE max_temperature_c IS NOT NULL AND NOT isnan(max_temperature_c)
  GROUP BY ALL
), r AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY peak_temperature_c DESC, city) AS INTEGER) AS rank,
         city, peak_temperature_c
  FROM p
)
SELECT * FROM r WHERE rank <= 3
