"""Keyed deduplication with a deterministic survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last(col: Column) -> list[Column]:
    """Sort keys placing NULL after every value, usable inside a struct ordering."""
    return [col.isNull(), col]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    Implemented as a grouped ``min_by`` over the whole row, a plain aggregate:
    each map task already reduces its copies of a key to one row before the
    shuffle, so a key repeated millions of times costs one row of network
    traffic per task instead of landing whole in one reducer.  With
    ``count_as`` the number of rows per key is added under that name.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    aggs = [F.min_by(F.struct(*others), ordering).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs).select(*keys, "_row.*", *([count_as] if count_as else []))
    return out.select(*df.columns, *([count_as] if count_as else []))


def earliest_copy_per_event(candidates: DataFrame) -> DataFrame:
    """One row per event_id: earliest collected_at (NULL last), then smallest partition, then offset."""
    order = nulls_last(F.col("collected_at")) + [F.col("kafka_partition"), F.col("kafka_offset")]
    return first_per_key(candidates, ["event_id"], order)


def drop_rare_copies(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` when repeated keys are rare, without shuffling whole rows.

    Only the key columns are shuffled, to count copies per key.  Rows whose
    key appears once (nearly all) pass through in place; the repeated keys
    (a small set, broadcast once its runtime size is known) have their copies
    reduced by ``first_per_key`` with ``order``.  If many keys repeat, the
    joins fall back to shuffle joins and the reduction is still combined
    map-side, so no key's copies pile up in one task.
    """
    keys = list(keys)
    repeated = (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")).filter(F.col("_copies") > 1).select(*keys)
    )
    once = df.join(repeated, keys, "left_anti")
    copies = df.join(repeated, keys, "left_semi")
    return once.unionByName(first_per_key(copies, keys, order).select(*df.columns))
