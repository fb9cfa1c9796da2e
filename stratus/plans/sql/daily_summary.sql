-- Daily weather per city straight from Silver.
SELECT city, observation_date, count(*) AS observations,
       min(temperature_c) AS min_temperature_c, avg(temperature_c) AS avg_temperature_c,
       max(temperature_c) AS max_temperature_c, avg(relative_humidity_pct) AS avg_humidity_pct,
       sum(coalesce(precipitation_mm, 0)) AS total_precipitation_mm, max(wind_speed_kmh) AS max_wind_speed_kmh
FROM silver_weather
WHERE city IS NOT NULL
GROUP BY city, observation_date
