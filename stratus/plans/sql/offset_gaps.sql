-- Missing and repeated offsets per topic partition.
WITH o AS (
  SELECT kafka_topic, kafka_partition, kafka_offset, count(*) AS n FROM bronze_weather GROUP BY ALL
)
SELECT kafka_topic, kafka_partition, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       count(*) AS distinct_offsets, max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE n > 1) AS repeated_offsets, sum(n)::BIGINT AS row_count
FROM o GROUP BY kafka_topic, kafka_partition
