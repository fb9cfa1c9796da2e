-- Gold hours rolled up to days, months and years per city, all in one table.
SELECT city, grain, date_trunc(grain, hour_start) AS period_start,
       avg(avg_temperature_c) AS avg_temperature_c, min(min_temperature_c) AS min_temperature_c,
       max(max_temperature_c) AS max_temperature_c, avg(avg_humidity_pct) AS avg_humidity_pct,
       sum(coalesce(total_precipitation_mm, 0)) AS total_precipitation_mm,
       avg(avg_wind_speed_kmh) AS avg_wind_speed_kmh, max(max_wind_speed_kmh) AS max_wind_speed_kmh,
       sum(records_count)::BIGINT AS records_count, count(*) AS hours
FROM hourly_weather, (VALUES ('day'), ('month'), ('year')) grains(grain) GROUP BY ALL
