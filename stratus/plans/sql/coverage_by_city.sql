-- Gold coverage per city.
SELECT city, timezone('UTC', min(hour_start)) AS first_record, timezone('UTC', max(hour_start)) AS last_record,
       count(*) AS total_records
FROM hourly_weather
GROUP BY city
ORDER BY city
