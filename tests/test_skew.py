"""Hot keys: a key holding most rows still gives whole, exact results."""

import datetime as dt

from pyspark.sql import functions as F

from stratus.operators.dedup import earliest_copy_per_event
from stratus.operators.ordered import prior_running_max


def test_hot_event_id_keeps_one_earliest_copy(spark):
    n = 60_000
    base = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).otherwise(F.lit("hot")).alias("event_id"),
        (F.col("id") % 11).cast("int").alias("kafka_partition"),
        F.col("id").alias("kafka_offset"),
        F.timestamp_seconds(F.lit(1_800_000_000) + (F.col("id") * 7919) % 100_000).alias("collected_at"),
    )
    out = earliest_copy_per_event(base.repartition(8))
    assert out.count() == n // 3 + 1
    hot = out.filter(F.col("event_id") == "hot").first()
    expected = base.filter(F.col("event_id") == "hot").orderBy("collected_at", "kafka_partition", "kafka_offset").first()
    assert (hot.kafka_partition, hot.kafka_offset) == (expected.kafka_partition, expected.kafka_offset)


def test_prefix_max_with_one_hot_time(spark):
    rows = spark.range(30_000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.col("id") % 97).alias("t"),
        (F.col("id") * 31 % 1000).alias("v"),
    )
    got = prior_running_max(rows, "t", "v", "m", buckets=6)
    hot = got.filter(F.col("t") == 5).select("m").distinct().collect()
    expected = rows.filter(F.col("t") < 5).agg(F.max("v")).first()[0]
    assert [r.m for r in hot] == [expected]
    assert got.count() == 30_000
