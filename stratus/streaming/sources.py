"""Streaming sources: the observation topic and Parquet tables read incrementally."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stratus.schemas import MESSAGE
from stratus.session import use_utc


def table_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream of newly added files, with a declared schema.

    ``path`` is normally a folder.  A single local file is streamed from its
    folder with a file-name filter, so one-file tables can be replayed too.
    ``max_files_per_trigger`` bounds a micro-batch, e.g. when catching up
    after downtime; by default a batch takes every new file.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def message_stream(
    spark: SparkSession,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The observation topic as a stream of Kafka-shaped records, from the earliest offset.

    With ``bootstrap_servers`` and ``topic`` this is Spark's Kafka source.
    Otherwise ``path`` names Parquet files of records with the Kafka columns
    (key, value, topic, partition, offset, timestamp), read as they arrive.
    ``max_offsets_per_trigger`` bounds a Kafka micro-batch.
    """
    use_utc(spark)
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
        return reader.load().select(*MESSAGE.fieldNames())
    if not path:
        raise ValueError("give either a Kafka server and topic or a path of topic records")
    return table_stream(spark, path, MESSAGE)
