-- Weather code occurrences per city and their share.
SELECT city, weather_code, count(*) AS observations,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM silver_weather
WHERE city IS NOT NULL
GROUP BY city, weather_code
