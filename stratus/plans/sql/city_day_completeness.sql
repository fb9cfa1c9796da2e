-- Rows, distinct ids and observed hours per city-day.
SELECT city, observation_date,
       count(*) AS row_count,
       count(DISTINCT event_id) AS distinct_ids,
       CAST(count(DISTINCT date_trunc('hour', timezone('UTC', observed_at))) AS INTEGER) AS hours_observed,
       CAST(24 - count(DISTINCT date_trunc('hour', timezone('UTC', observed_at))) AS INTEGER) AS missing_hours
FROM silver_weather
WHERE city IS NOT NULL
GROUP BY city, observation_date
