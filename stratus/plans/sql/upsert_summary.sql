-- What a full Gold refresh would insert, replace and leave.
WITH r AS (
  SELECT DISTINCT city, date_trunc('hour', timezone('UTC', observed_at)) AS hour_start, true AS m FROM silver_weather
), s AS (
  SELECT city, timezone('UTC', hour_start) AS hour_start, true AS m FROM hourly_weather
), j AS (
  SELECT r.m IS NOT NULL AS n, s.m IS NOT NULL AS st
  FROM r FULL OUTER JOIN s ON r.city = s.city AND r.hour_start = s.hour_start
)
SELECT count(*) FILTER (WHERE n) AS calculated, count(*) FILTER (WHERE n AND NOT st) AS inserted,
       count(*) FILTER (WHERE n AND st) AS updated, count(*) FILTER (WHERE st AND NOT n) AS untouched,
       count(*) AS gold_rows_after
FROM j
