-- Hourly temperatures per city in time order.
SELECT city, timezone('UTC', hour_start) AS hour_start, avg_temperature_c, min_temperature_c, max_temperature_c
FROM hourly_weather
ORDER BY city, hour_start
