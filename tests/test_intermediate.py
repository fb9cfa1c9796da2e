"""Intermediate results: later joins must know how large they are."""

from pyspark.sql import functions as F

from stratus.operators.parse import observation_candidates
from stratus.session import materialize, scratch_path


def test_size_of_an_intermediate_result_is_not_underestimated(spark):
    n = 20_000
    path = scratch_path(spark, "bronze")
    spark.range(n).select(  # messages made up for this test
        F.format_string('{"event_id": "%s", "city": "a", "observed_at": "2026-02-01T10:00"}', F.sha2(F.col("id").cast("string"), 256)).alias("raw_payload"),
        F.lit("t").alias("kafka_topic"),
        F.lit(0).alias("kafka_partition"),
        F.col("id").alias("kafka_offset"),
    ).write.parquet(path)
    ids = materialize(observation_candidates(spark.read.parquet(path)).select("event_id"))
    assert ids.count() == n
    assert ids._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() >= 32 * n
