-- NULL counts of each measure per city.
SELECT city, count(*) AS row_count,
       count(*) FILTER (WHERE temperature_c IS NULL) AS null_temperature_c,
       count(*) FILTER (WHERE relative_humidity_pct IS NULL) AS null_relative_humidity_pct,
       count(*) FILTER (WHERE apparent_temperature_c IS NULL) AS null_apparent_temperature_c,
       count(*) FILTER (WHERE precipitation_mm IS NULL) AS null_precipitation_mm,
       count(*) FILTER (WHERE rain_mm IS NULL) AS null_rain_mm,
       count(*) FILTER (WHERE weather_code IS NULL) AS null_weather_code,
       count(*) FILTER (WHERE cloud_cover_pct IS NULL) AS null_cloud_cover_pct,
       count(*) FILTER (WHERE surface_pressure_hpa IS NULL) AS null_surface_pressure_hpa,
       count(*) FILTER (WHERE wind_speed_kmh IS NULL) AS null_wind_speed_kmh,
       count(*) FILTER (WHERE wind_direction_deg IS NULL) AS null_wind_direction_deg
FROM silver_weather
WHERE city IS NOT NULL
GROUP BY city
