-- Freshness of each catalog location against the newest Silver observation.
WITH newest AS (SELECT max(observed_at) AS t FROM silver_weather),
per_city AS (
  SELECT city, max(observed_at) AS last_observed_at, count(*) AS observations
  FROM silver_weather WHERE city IS NOT NULL GROUP BY city
)
SELECT l.name AS city, timezone('UTC', p.last_observed_at) AS last_observed_at,
       coalesce(p.observations, 0) AS observations,
       (epoch_us((SELECT t FROM newest)) - epoch_us(p.last_observed_at)) / 3600000000.0 AS hours_behind,
       CASE WHEN p.last_observed_at IS NULL THEN 'never'
            WHEN (epoch_us((SELECT t FROM newest)) - epoch_us(p.last_observed_at)) / 3600000000.0 > 2 THEN 'stale'
            ELSE 'fresh' END AS status
FROM locations l LEFT JOIN per_city p ON p.city = l.name
