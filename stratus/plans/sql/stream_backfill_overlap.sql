-- City-days where streamed and backfilled rows share ids.
WITH r AS (
  SELECT city, observation_date, event_id,
         starts_with(split_part(source_file, '/', -1), 'backfill-') AS b
  FROM silver_weather WHERE event_id IS NOT NULL AND city IS NOT NULL
), per_id AS (
  SELECT city, observation_date, event_id,
         count(*) FILTER (WHERE NOT b) AS s, count(*) FILTER (WHERE b) AS bf
  FROM r GROUP BY ALL
)
SELECT city, observation_date, sum(s)::BIGINT AS streamed_rows, sum(bf)::BIGINT AS backfilled_rows,
       count(*) FILTER (WHERE s > 0 AND bf > 0) AS shared_ids
FROM per_id GROUP BY city, observation_date
HAVING count(*) FILTER (WHERE s > 0 AND bf > 0) > 0
