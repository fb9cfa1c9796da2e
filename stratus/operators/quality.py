"""Silver quality profile and gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.measures import out_of_range

# Gate rules in the order they are checked: (rule, profile counter, holds when).
RULES: list[tuple[str, str]] = [
    ("table_not_empty", "total_rows"),
    ("no_null_event_id", "null_event_id"),
    ("no_null_city", "null_city"),
    ("no_null_observed_at", "null_observed_at"),
    ("no_invalid_temperature", "invalid_temperature"),
]


class QualityGateError(RuntimeError):
    """Silver broke a quality rule; ``rule`` names the first one that failed."""

    def __init__(self, rule: str, profile: dict):
        super().__init__(f"Silver quality gate failed: {rule} ({profile})")
        self.rule = rule
        self.profile = profile


def breaks_rule() -> Column:
    """Whether a Silver row breaks one of the rules that hold for single rows."""
    missing = [F.col(c).isNull() for c in ("event_id", "city", "observed_at")]
    return missing[0] | missing[1] | missing[2] | out_of_range(F.col("temperature_c"))


def quality_profile(silver: DataFrame) -> DataFrame:
    """One row of counters over all rows in a single pass; all zero for no rows."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("event_id").isNull()).alias("null_event_id"),
        F.count_if(F.col("city").isNull()).alias("null_city"),
        F.count_if(F.col("observed_at").isNull()).alias("null_observed_at"),
        F.count_if(out_of_range(F.col("temperature_c"))).alias("invalid_temperature"),
    )


def quality_gate(profile: DataFrame) -> DataFrame:
    """Add ``passed`` and ``failed_rule`` (the first broken rule, else NULL) to a profile."""
    failed = F.lit(None).cast("string")
    for rule, counter in reversed(RULES):
        broken = F.col(counter) == 0 if counter == "total_rows" else F.col(counter) > 0
        failed = F.when(broken, F.lit(rule)).otherwise(failed)
    return profile.withColumn("failed_rule", failed).select(
        "total_rows",
        "null_event_id",
        "null_city",
        "null_observed_at",
        "invalid_temperature",
        F.col("failed_rule").isNull().alias("passed"),
        "failed_rule",
    )


def enforce(gate: DataFrame) -> dict:
    """Evaluate a one-row gate and raise QualityGateError naming the first failed rule."""
    row = gate.first()
    result = row.asDict() if row is not None else {"failed_rule": "table_not_empty"}
    if result.get("failed_rule"):
        raise QualityGateError(result["failed_rule"], result)
    return result
