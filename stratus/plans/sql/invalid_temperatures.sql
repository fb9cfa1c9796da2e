-- Silver rows with an implausible temperature.
SELECT event_id, city, timezone('UTC', observed_at) AS observed_at, temperature_c, source_file
FROM silver_weather
WHERE temperature_c < -100 OR temperature_c > 70 OR isnan(temperature_c)
