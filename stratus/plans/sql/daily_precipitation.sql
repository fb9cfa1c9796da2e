-- Total precipitation per city and day.
SELECT city, CAST(timezone('UTC', hour_start) AS DATE) AS day,
       sum(coalesce(total_precipitation_mm, 0)) AS total_precipitation_mm, count(*) AS hours
FROM hourly_weather GROUP BY ALL
