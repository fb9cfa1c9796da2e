-- Mean humidity per city and day.
SELECT city, CAST(timezone('UTC', hour_start) AS DATE) AS day, avg(avg_humidity_pct) AS avg_humidity_pct, count(*) AS hours
FROM hourly_weather GROUP BY ALL
