-- Quality counters with the first failed rule.
WITH p AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE event_id IS NULL) AS null_event_id,
         count(*) FILTER (WHERE city IS NULL) AS null_city,
         count(*) FILTER (WHERE observed_at IS NULL) AS null_observed_at,
         count(*) FILTER (WHERE temperature_c < -100 OR temperature_c > 70 OR isnan(temperature_c)) AS invalid_temperature
  FROM silver_weather
), r AS (
  SELECT *, CASE WHEN total_rows = 0 THEN 'table_not_empty'
                 WHEN null_event_id > 0 THEN 'no_null_event_id'
                 WHEN null_city > 0 THEN 'no_null_city'
                 WHEN null_observed_at > 0 THEN 'no_null_observed_at'
                 WHEN invalid_temperature > 0 THEN 'no_invalid_temperature' END AS failed_rule
  FROM p
)
SELECT total_rows, null_event_id, null_city, null_observed_at, invalid_temperature,
       failed_rule IS NULL AS passed, failed_rule
FROM r
