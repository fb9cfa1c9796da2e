"""The Gold hourly table: keyed upserts that readers see whole or not at all.

Gold is keyed by (city, hour_start) and partitioned by ``hour_date``, the UTC
date of ``hour_start``.  An upsert

1. stages the incoming rows once (this cuts the lineage back to Silver, so the
   rollup is never computed twice, and survives executor loss);
2. checks the staged rows against the table's constraints;
3. merges them with the stored rows of the dates they touch, writes these dates
   to new folders, and last names the new folders in one small version file.

Nothing is deleted: a stored key is either kept or replaced.  The folders of
before stay, so the last upsert can be undone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from stratus.operators.upsert import check_keys, upsert
from stratus.plans.versions import VersionedTable, partitions_of
from stratus.schemas import GOLD, GOLD_COLUMNS, GOLD_KEY
from stratus.session import scratch_path

PARTITION = "hour_date"
STORED = StructType(GOLD.fields + [StructField(PARTITION, DateType(), True)])


class GoldTable:
    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, STORED, [PARTITION])
        self.spark = self.table.spark

    def read(self) -> DataFrame:
        return self.table.read().select(*GOLD_COLUMNS)

    def _dated(self, rows: DataFrame) -> DataFrame:
        return rows.select(*GOLD_COLUMNS, F.to_date("hour_start").alias(PARTITION))

    def create(self, rows: DataFrame) -> "GoldTable":
        """Write ``rows`` as the table's initial content (in place of any)."""
        check_keys(rows, GOLD_KEY, ["records_count"])
        self.table.change(self._dated(rows), sort=GOLD_KEY)
        return self

    def create_if_missing(self) -> "GoldTable":
        """Create the table without rows unless it exists."""
        if self.table.version() is None:
            self.create(self.spark.createDataFrame([], GOLD))
        return self

    def upsert(self, incoming: DataFrame) -> dict:
        """Insert or replace ``incoming`` rows by key; returns counts of the run."""
        staged_path = scratch_path(self.spark, "gold-incoming")
        incoming.select(*GOLD_COLUMNS).write.parquet(staged_path)
        staged = self.spark.read.schema(GOLD).parquet(staged_path)
        rows = check_keys(staged, GOLD_KEY, ["records_count"])
        if rows:
            base = self.table.version()
            touched = partitions_of(self._dated(staged), PARTITION)
            stored = self.table.read(touched, base).select(*GOLD_COLUMNS)
            self.table.change(self._dated(upsert(stored, staged, GOLD_KEY)), touched, base, sort=GOLD_KEY)
        return {"gold_rows_upserted": rows}

    def undo(self) -> None:
        """Take back the last upsert: its inserted hours go, and replaced ones have their former values again."""
        self.table.undo()
