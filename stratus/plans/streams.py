"""Bounded runs of the streaming jobs over stored tables.

Each run uses its own Bronze/Silver folders and checkpoints below the
session's checkpoint directory and stops once all available input is
processed (``availableNow``), so it can be scheduled like a batch job and
resumed later from its checkpoint.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from stratus.plans.gold import seeded_gold, refresh_gold
from stratus.plans.silver import read_silver, rebuild_silver, write_silver
from stratus.schemas import BRONZE
from stratus.session import scratch_path
from stratus.sources.tables import read_table, table_path
from stratus.streaming.bronze import bronze_stream_query
from stratus.streaming.silver import await_late_rows, silver_stream_query
from stratus.streaming.sources import message_stream, table_stream

log = logging.getLogger(__name__)
ONCE = {"availableNow": True}


def land_topic(spark: SparkSession, topic_path: str, bronze_path: str, checkpoint: str) -> None:
    """Land all available topic records into Bronze and stop."""
    query = bronze_stream_query(message_stream(spark, path=topic_path), bronze_path, checkpoint, ONCE)
    query.awaitTermination()


def clean_bronze(spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str) -> int:
    """Clean all available Bronze files into Silver and stop; returns rows dropped behind the watermark."""
    query = silver_stream_query(table_stream(spark, bronze_path, BRONZE), silver_path, checkpoint, ONCE)
    dropped = await_late_rows(query)
    log.info("silver stream dropped %d rows behind the watermark", dropped)
    return dropped


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BRONZE).parquet(path)


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land every topic record into a fresh Bronze folder; returns Bronze."""
    bronze = scratch_path(spark, "bronze")
    land_topic(spark, table_path(root, "topic_messages"), bronze, scratch_path(spark, "bronze-checkpoint"))
    return read_bronze(spark, bronze)


def silver_stream_clean(spark: SparkSession, root: str) -> DataFrame:
    """Run the Silver stream over all of Bronze as one micro-batch; returns the Silver written."""
    silver = scratch_path(spark, "silver-stream")
    clean_bronze(spark, table_path(root, "bronze_weather"), silver, scratch_path(spark, "silver-checkpoint"))
    return read_silver(spark, silver)


def topic_to_silver_stream(spark: SparkSession, root: str) -> DataFrame:
    """Chained streams: topic -> Bronze, then only the landed Bronze -> Silver."""
    bronze = scratch_path(spark, "bronze")
    silver = scratch_path(spark, "silver-stream")
    land_topic(spark, table_path(root, "topic_messages"), bronze, scratch_path(spark, "bronze-checkpoint"))
    clean_bronze(spark, bronze, silver, scratch_path(spark, "silver-checkpoint"))
    return read_silver(spark, silver)


def medallion_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Land the topic into Bronze, rebuild Silver rows from all Bronze, append them, refresh Gold.

    Appended rows are not deduplicated against stored Silver: an id already
    there counts twice in Gold, as the stream and backfill writers would.
    """
    landed = scratch_path(spark, "bronze")
    land_topic(spark, table_path(root, "topic_messages"), landed, scratch_path(spark, "bronze-checkpoint"))
    bronze = read_table(spark, root, "bronze_weather").unionByName(read_bronze(spark, landed))
    appended = scratch_path(spark, "silver-appended")
    write_silver(rebuild_silver(bronze), appended, mode="append")
    stored = read_table(spark, root, "silver_weather").drop("source_file")
    silver = stored.unionByName(read_silver(spark, appended))
    gold = seeded_gold(spark, root)
    refresh_gold(gold, silver)
    return gold.read()
