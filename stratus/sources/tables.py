"""Batch readers for the lake's tables.

A lake root holds one Parquet dataset per table, ``<root>/<name>.parquet``
(a file or a folder of files).  Every read declares its schema, so the reader
touches no footer to discover types and Catalyst can prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.schemas import LOCATION, TABLE_SCHEMAS
from stratus.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema.

    With ``missing_ok`` a table that does not exist reads as no rows, for
    checks that must report an absent table rather than fail on it.
    """
    use_utc(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(table_path(root, name))
    except AnalysisException:
        if not missing_ok or schema is None:
            raise
        return spark.createDataFrame([], schema)


class EmptyCatalogError(ValueError):
    """The location catalog is missing or has no row."""


def load_locations(spark: SparkSession, path: str) -> DataFrame:
    """Load the location catalog that drives polling and backfill.

    Values are returned unchanged.  A missing or empty catalog is an error,
    raised here rather than letting a job silently do nothing.  The emptiness
    probe reads at most one row.
    """
    use_utc(spark)
    try:
        catalog = spark.read.schema(LOCATION).parquet(path)
        empty = catalog.isEmpty()
    except Exception as exc:  # missing path or unreadable files
        raise EmptyCatalogError(f"location catalog not readable at {path}: {exc}") from exc
    if empty:
        raise EmptyCatalogError(f"location catalog at {path} has no location")
    return catalog.select("name", "display_name", F.col("latitude").cast("double"), F.col("longitude").cast("double"))
