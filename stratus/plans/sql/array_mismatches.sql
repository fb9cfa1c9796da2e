-- Archive measure arrays that are missing or not aligned with the time array.
WITH r AS (
  SELECT location, timezone('UTC', requested_at) AS requested_at, hourly FROM archive_responses
  WHERE status = 200 AND hourly IS NOT NULL
), m AS (
  SELECT location, requested_at, CAST(len(hourly.time) AS INTEGER) AS time_len,
         unnest([
           {'measure': 'temperature_2m', 'n': len(hourly.temperature_2m)},
           {'measure': 'relative_humidity_2m', 'n': len(hourly.relative_humidity_2m)},
           {'measure': 'apparent_temperature', 'n': len(hourly.apparent_temperature)},
           {'measure': 'precipitation', 'n': len(hourly.precipitation)},
           {'measure': 'rain', 'n': len(hourly.rain)},
           {'measure': 'weather_code', 'n': len(hourly.weather_code)},
           {'measure': 'cloud_cover', 'n': len(hourly.cloud_cover)},
           {'measure': 'surface_pressure', 'n': len(hourly.surface_pressure)},
           {'measure': 'wind_speed_10m', 'n': len(hourly.wind_speed_10m)},
           {'measure': 'wind_direction_10m', 'n': len(hourly.wind_direction_10m)}
         ]) AS x
  FROM r
)
SELECT location, requested_at, x.measure AS measure, time_len, CAST(x.n AS INTEGER) AS array_len
FROM m
WHERE x.n IS NULL OR time_len IS NULL OR x.n <> time_len
