-- One-pass Silver quality counters.
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE event_id IS NULL) AS null_event_id,
       count(*) FILTER (WHERE city IS NULL) AS null_city,
       count(*) FILTER (WHERE observed_at IS NULL) AS null_observed_at,
       count(*) FILTER (WHERE temperature_c < -100 OR temperature_c > 70 OR isnan(temperature_c)) AS invalid_temperature
FROM silver_weather
