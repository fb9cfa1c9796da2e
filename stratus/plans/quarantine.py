"""Repairing Silver after a failed quality gate.

Good and quarantined rows are two partitions of one versioned table, so a row
moves from one to the other in a single step: readers never see it in both or
in neither, and the move can be undone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from stratus.operators.quality import QualityGateError, breaks_rule
from stratus.plans.gold import gated_refresh, seeded_gold
from stratus.plans.versions import VersionedTable, partitions_of
from stratus.schemas import SILVER_STORED
from stratus.session import scratch_path
from stratus.sources.tables import read_table

_STATE = "quarantined"


def guarded_silver(spark: SparkSession, path: str) -> VersionedTable:
    """A Silver table with a quarantine."""
    schema = StructType([*SILVER_STORED.fields, StructField(_STATE, BooleanType())])
    return VersionedTable(spark, path, schema, [_STATE, "observation_date"])


def rows_of(silver: VersionedTable, quarantined: bool = False) -> DataFrame:
    """Silver itself, or the rows in quarantine, with their columns unchanged."""
    prefix = f"{_STATE}={str(quarantined).lower()}/"
    version = silver.version()
    return silver.read([name for name in version.runs if name.startswith(prefix)], version).drop(_STATE)


def quarantine_bad_rows(silver: VersionedTable) -> int:
    """Move the rows that break a quality rule to quarantine; returns their number.

    Only dates with such rows are rewritten.  If no row at all would remain,
    nothing moves and the quality gate fails.
    """
    base = silver.version()
    good = rows_of(silver)
    bad = good.where(breaks_rule())
    moved = bad.count()
    if good.where(~breaks_rule()).isEmpty():
        raise QualityGateError("table_not_empty", {"total_rows": 0})
    if moved:
        days = partitions_of(bad, "observation_date")
        names = [f"{_STATE}={state}/{day}" for state in ("false", "true") for day in days]
        silver.change(silver.read(names, base).withColumn(_STATE, F.col(_STATE) | breaks_rule()), names, base)
    return moved


def quarantine_and_refresh_gold(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the Silver rows that break a rule, then refresh Gold from the others; returns the new Gold."""
    silver = guarded_silver(spark, scratch_path(spark, "silver-guarded"))
    silver.change(read_table(spark, root, "silver_weather").withColumn(_STATE, F.lit(False)))
    gold = seeded_gold(spark, root)
    quarantine_bad_rows(silver)
    gated_refresh(gold, rows_of(silver))
    return gold.read()
