-- Hourly weather per city over all Silver rows (repeats counted).
SELECT city,
       min(display_name) AS display_name,
       date_trunc('hour', timezone('UTC', observed_at)) AS hour_start,
       avg(temperature_c) AS avg_temperature_c,
       min(temperature_c) AS min_temperature_c,
       max(temperature_c) AS max_temperature_c,
       avg(relative_humidity_pct) AS avg_humidity_pct,
       sum(coalesce(precipitation_mm, 0)) AS total_precipitation_mm,
       avg(wind_speed_kmh) AS avg_wind_speed_kmh,
       max(wind_speed_kmh) AS max_wind_speed_kmh,
       count(*) AS records_count
FROM silver_weather
GROUP BY city, date_trunc('hour', timezone('UTC', observed_at))
