"""Keyed replacement: insert new keys, replace existing ones, never delete."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintError(ValueError):
    """Rows about to be written break a table constraint."""


def retain_unmatched(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is absent from ``incoming`` (a left anti join)."""
    return stored.join(incoming.select(*keys), list(keys), "left_anti").select(*stored.columns)


def upsert(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``incoming`` rows plus every stored row whose key ``incoming`` does not have."""
    return retain_unmatched(stored, incoming, keys).unionByName(incoming.select(*stored.columns))


def check_keys(df: DataFrame, keys: Sequence[str], not_null: Sequence[str] = ()) -> int:
    """Raise ConstraintError if a key or required column is NULL or a key repeats; return the row count.

    One job: rows are grouped by key (a partial aggregation), and the groups
    are summarised into repeated keys, NULL keys and NULL required values.
    Meant for staged (already materialised) rows.
    """
    keys = list(keys)
    extra = [c for c in not_null if c not in keys]
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in extra]
    )
    summary = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_keys"),
        *[F.coalesce(F.sum(F.when(F.col(k).isNull(), F.col("_n"))), F.lit(0)).alias(k) for k in keys],
        *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(c) for c in extra],
    ).first().asDict()
    broken = {c: summary[c] for c in keys + extra if summary[c]}
    if broken:
        raise ConstraintError(f"NULL values in required columns: {broken}")
    if summary["repeated_keys"]:
        raise ConstraintError(f"{summary['repeated_keys']} keys {keys} repeat")
    return int(summary["rows"])
