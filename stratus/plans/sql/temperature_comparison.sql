-- Temperature per city over all Gold hours.
SELECT city, avg(avg_temperature_c) AS mean_temperature_c, min(min_temperature_c) AS lowest_temperature_c,
       max(max_temperature_c) AS highest_temperature_c, count(*) AS hours
FROM hourly_weather
GROUP BY city
