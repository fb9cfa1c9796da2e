-- Mean and peak wind per city and day.
SELECT city, CAST(timezone('UTC', hour_start) AS DATE) AS day, avg(avg_wind_speed_kmh) AS avg_wind_speed_kmh,
       max(max_wind_speed_kmh) AS max_wind_speed_kmh, count(*) AS hours
FROM hourly_weather GROUP BY ALL
