"""Checks and monitoring reports over the Bronze landing layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.ids import event_id
from stratus.functions.times import hour_bucket
from stratus.operators.ordered import prior_running_max
from stratus.operators.parse import observation_candidates, one_row_per_record, parse_payload
from stratus.schemas import RECORD_KEY
from stratus.session import materialize


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def busiest_keys(bronze: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` message keys by Bronze rows and their share of all rows (NULL keys included).

    Counting is a partial aggregation; the top-k is taken without a global
    sort, and the denominator is a scalar subquery rather than a join.
    """
    total = bronze.select(F.count(F.lit(1))).scalar()
    counts = bronze.filter(F.col("event_key").isNotNull()).groupBy("event_key").agg(F.count(F.lit(1)).alias("row_count"))
    ranked = counts.orderBy(F.desc("row_count"), F.asc("event_key")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("row_count"), F.asc("event_key")))
    return ranked.select(
        rank.cast("int").alias("rank"), "event_key", "row_count", (F.col("row_count") / total).alias("share")
    )


def offset_gaps(bronze: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct, missing and repeated offsets, rows."""
    per_offset = bronze.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_offset.groupBy("kafka_topic", "kafka_partition")
        .agg(
            F.min("kafka_offset").alias("min_offset"),
            F.max("kafka_offset").alias("max_offset"),
            F.count(F.lit(1)).alias("distinct_offsets"),
            F.count_if(F.col("_n") > 1).alias("repeated_offsets"),
            F.sum("_n").alias("row_count"),
        )
        .withColumn(
            "missing_offsets",
            F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets"),
        )
        .select(
            "kafka_topic",
            "kafka_partition",
            "min_offset",
            "max_offset",
            "distinct_offsets",
            "missing_offsets",
            "repeated_offsets",
            "row_count",
        )
    )


def ingest_latency(bronze: DataFrame) -> DataFrame:
    """Per city: collection -> broker and broker -> Bronze lags in seconds (avg and max)."""
    cands = observation_candidates(bronze, keep=["kafka_timestamp", "ingested_at"])
    rows = cands.filter(F.col("collected_at").isNotNull()).select(
        "city",
        _seconds_between(F.col("kafka_timestamp"), F.col("collected_at")).alias("broker_lag"),
        _seconds_between(F.col("ingested_at"), F.col("kafka_timestamp")).alias("landing_lag"),
    )
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("broker_lag").alias("avg_broker_lag_s"),
        F.max("broker_lag").alias("max_broker_lag_s"),
        F.avg("landing_lag").alias("avg_landing_lag_s"),
        F.max("landing_lag").alias("max_landing_lag_s"),
    )


def duplicate_polls(bronze: DataFrame) -> DataFrame:
    """Per (city, observation_date): messages, distinct events and the repeated share."""
    cands = observation_candidates(bronze)
    return (
        cands.groupBy("city", "observation_date")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("event_id").alias("distinct_events"))
        .withColumn("duplicate_messages", F.col("messages") - F.col("distinct_events"))
        .withColumn("duplicate_share", F.col("duplicate_messages") / F.col("messages"))
    )


def event_id_mismatches(bronze: DataFrame) -> DataFrame:
    """Events whose id is not the hash of their city and observation time text as sent."""
    records = one_row_per_record(bronze.select(*RECORD_KEY, "raw_payload"))
    parsed = parse_payload(records, keep=list(RECORD_KEY), keep_time_text=True)
    cands = parsed.filter(
        F.col("event_id").isNotNull() & F.col("city").isNotNull() & F.col("observed_at_text").isNotNull()
    )
    expected = event_id(F.col("city"), F.col("observed_at_text"))
    return (
        cands.withColumn("expected_id", expected)
        .filter(F.col("event_id") != F.col("expected_id"))
        .select("kafka_partition", "kafka_offset", "city", "observed_at_text", "event_id", "expected_id")
    )


def late_arrivals(bronze: DataFrame, delay_minutes: int = 30) -> DataFrame:
    """Candidates arriving ``delay_minutes`` or more behind the newest observation already received.

    ``high_mark`` is the largest observed_at among candidates with a strictly
    earlier broker time, over all cities; computed as a distributed prefix
    maximum, never by ordering all rows in one task.
    """
    cands = materialize(
        observation_candidates(bronze, keep=["kafka_timestamp"]).select(
            "kafka_partition", "kafka_offset", "event_id", "city", "observed_at", "kafka_timestamp"
        )
    )
    marks = prior_running_max(cands, order_col="kafka_timestamp", value_col="observed_at", out_col="high_mark")
    late = F.col("observed_at") <= F.col("high_mark") - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")
    return (
        marks.filter(late)
        .withColumn("behind_minutes", _seconds_between(F.col("high_mark"), F.col("observed_at")) / 60.0)
        .select(
            "kafka_partition",
            "kafka_offset",
            "event_id",
            "city",
            "observed_at",
            "kafka_timestamp",
            "high_mark",
            "behind_minutes",
        )
    )


def watermark_drops(bronze: DataFrame, delay_minutes: int = 30, trigger_seconds: int = 30) -> DataFrame:
    """Rows the Silver stream drops behind its event-time watermark, per city.

    Bronze is replayed in the micro-batches the stream would have formed
    (``trigger_seconds`` of landing time each).  A batch's watermark is the
    largest observed_at of all earlier batches minus the delay; a candidate at
    or before it is dropped.
    """
    cands = materialize(observation_candidates(bronze, keep=["ingested_at"]).select("city", "observed_at", "ingested_at"))
    batch = F.floor(F.unix_micros("ingested_at") / F.lit(trigger_seconds * 1_000_000)).cast("long")
    marks = prior_running_max(
        cands.withColumn("micro_batch", batch), order_col="micro_batch", value_col="observed_at", out_col="_max_before"
    )
    watermark = F.col("_max_before") - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")
    dropped = F.coalesce(F.col("observed_at") <= watermark, F.lit(False))
    return marks.groupBy("city").agg(
        F.count(F.lit(1)).alias("candidate_rows"),
        F.count_if(dropped).alias("dropped_rows"),
        F.max(F.when(dropped, F.col("micro_batch"))).alias("last_dropping_batch"),
    )


def unknown_and_silent(bronze: DataFrame, locations: DataFrame) -> DataFrame:
    """Reporting cities missing from the catalog, and catalog names that never report."""
    per_city = observation_candidates(bronze).groupBy("city").agg(F.count(F.lit(1)).alias("messages"))
    names = locations.select(F.col("name").alias("city")).distinct()
    unknown = per_city.join(names, "city", "left_anti").withColumn("status", F.lit("unknown"))
    silent = (
        names.join(per_city.select("city"), "city", "left_anti")
        .withColumn("status", F.lit("silent"))
        .withColumn("messages", F.lit(0).cast("long"))
    )
    return unknown.select("city", "status", "messages").unionByName(silent.select("city", "status", "messages"))


def approx_events_per_day(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct events per observation date, exact candidate count."""
    cands = observation_candidates(bronze)
    return cands.groupBy("observation_date").agg(
        F.approx_count_distinct("event_id", rsd).cast("double").alias("approx_events"),
        F.count(F.lit(1)).alias("messages"),
    )


def approx_cities_per_hour(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct reporting cities per UTC hour."""
    cands = observation_candidates(bronze)
    return cands.groupBy(hour_bucket(F.col("observed_at")).alias("hour_start")).agg(
        F.approx_count_distinct("city", rsd).cast("double").alias("approx_cities")
    )
