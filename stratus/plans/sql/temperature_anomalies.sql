-- Gold hours more than three standard deviations from their city's mean temperature.
WITH v AS (
  SELECT * FROM hourly_weather WHERE avg_temperature_c IS NOT NULL AND NOT isnan(avg_temperature_c)
), s AS (
  SELECT city, avg(avg_temperature_c) AS city_mean_c, stddev_samp(avg_temperature_c) AS city_stddev_c FROM v GROUP BY city
)
SELECT v.city, timezone('UTC', v.hour_start) AS hour_start, v.avg_temperature_c, s.city_mean_c, s.city_stddev_c,
       (v.avg_temperature_c - s.city_mean_c) / s.city_stddev_c AS z_score
FROM v JOIN s ON s.city = v.city
WHERE s.city_stddev_c > 0 AND abs((v.avg_temperature_c - s.city_mean_c) / s.city_stddev_c) > 3
