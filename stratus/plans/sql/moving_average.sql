-- Trailing 24-hour mean of hourly mean temperature per city.
SELECT city, timezone('UTC', hour_start) AS hour_start, avg_temperature_c,
       avg(avg_temperature_c) OVER w AS mean_24h_temperature_c,
       count(avg_temperature_c) OVER w AS window_hours
FROM hourly_weather
WINDOW w AS (PARTITION BY city ORDER BY hour_start RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW)
