"""Session settings every job relies on, and the shared scratch area.

All times in the lake are UTC.  Jobs pin the session time zone so that
``date_trunc``, ``to_date`` and zone-less ISO text mean UTC regardless of the
cluster default.

Intermediate tables (staged Gold, rewritten Silver partitions, streaming
checkpoints) go below the cluster's shared ``spark.checkpoint.dir``.  Only when
that is unset and the session runs in local mode (tests, laptops) is a private
temporary folder chosen and registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, creating a local one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="stratus-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint directory for one job run."""
    return f"{checkpoint_root(spark)}/stratus/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared checkpoint directory and return a DataFrame reading it.

    Used where one intermediate result feeds several actions: it is computed
    once, its lineage is cut, and a lost executor does not force recomputing
    everything upstream.  The rows are stored as Parquet, so that later joins
    are planned by the size they really have: a checkpoint keeps the estimate
    made before the rows were computed, which can be low enough to broadcast
    a table of millions of rows through the driver.
    """
    path = scratch_path(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
