-- Gaps in each city's Gold history.
WITH h AS (
  SELECT city, timezone('UTC', hour_start) AS hour_start,
         lag(timezone('UTC', hour_start)) OVER (PARTITION BY city ORDER BY hour_start) AS prev
  FROM hourly_weather
), g AS (
  SELECT city, hour_start, CAST(epoch(hour_start - prev) // 3600 - 1 AS BIGINT) AS gap, prev + INTERVAL 1 HOUR AS gap_start
  FROM h
), best AS (
  SELECT city, gap, gap_start,
         row_number() OVER (PARTITION BY city ORDER BY gap DESC NULLS LAST, gap_start) AS k
  FROM g WHERE gap > 0
), s AS (
  SELECT city, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS present_hours,
         CAST(epoch(max(hour_start) - min(hour_start)) // 3600 + 1 - count(DISTINCT hour_start) AS BIGINT) AS missing_hours
  FROM g GROUP BY city
)
SELECT s.city, first_hour, last_hour, present_hours, missing_hours,
       coalesce(best.gap, 0) AS longest_gap_hours, best.gap_start
FROM s LEFT JOIN best ON best.city = s.city AND best.k = 1
