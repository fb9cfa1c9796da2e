-- Ten busiest message keys in Bronze.
WITH c AS (
  SELECT event_key, count(*) AS row_count FROM bronze_weather WHERE event_key IS NOT NULL GROUP BY event_key
)
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, event_key) AS INTEGER) AS rank, event_key, row_count,
       row_count / (SELECT count(*) FROM bronze_weather) AS share
FROM c
ORDER BY row_count DESC, event_key
LIMIT 10
