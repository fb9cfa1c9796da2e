"""Merging the many small files that the Silver stream writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.silver_reports import is_backfilled
from stratus.schemas import SILVER, SILVER_STORED
from stratus.session import scratch_path
from stratus.sources.tables import read_table

#: Event ids alone take 64 bytes a row, so a file of so many rows fills 128 MB.
ROWS_PER_FILE = 2_100_000


def compact_silver(silver: DataFrame, path: str) -> DataFrame:
    """Write the streamed rows of ``silver`` to the new folder ``path``, one file per date; returns the new Silver.

    A date with more than ``ROWS_PER_FILE`` rows gets several files.
    Backfilled rows stay in their files, so a later backfill can still replace
    a city-day.  The files that held the streamed rows are no part of the new
    Silver; they are not deleted, as readers may still be using them.
    """
    backfilled = F.coalesce(is_backfilled(F.col("source_file")), F.lit(False))
    streamed = silver.where(~backfilled).select(*SILVER.fieldNames())
    files = streamed.groupBy("observation_date").agg(F.ceil(F.count("*") / ROWS_PER_FILE).alias("files"))
    dealt = streamed.join(files, "observation_date").withColumn(
        "file", F.pmod(F.xxhash64("event_id", "city", "observed_at"), F.col("files"))
    )
    dealt.repartition("observation_date", "file").select(*SILVER.fieldNames()).write.partitionBy("observation_date").parquet(path)
    merged = silver.sparkSession.read.schema(SILVER).parquet(path).select(
        *SILVER.fieldNames(), F.regexp_extract("_metadata.file_path", "([^/]+/[^/]+)$", 1).alias("source_file")
    )
    return merged.unionByName(silver.where(backfilled).select(*SILVER_STORED.fieldNames()))


def silver_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Silver with the streamed rows of each date merged into one file."""
    return compact_silver(read_table(spark, root, "silver_weather"), scratch_path(spark, "silver-compacted"))
