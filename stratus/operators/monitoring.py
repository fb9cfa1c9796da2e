"""Freshness and anomaly monitors over Silver and Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HOUR_US = 3_600_000_000.0


def stale_locations(silver: DataFrame, locations: DataFrame, max_hours_behind: float = 2.0) -> DataFrame:
    """Freshness of every catalog location against the newest observation of any city.

    ``hours_behind`` is the gap between the newest Silver observation overall
    and the location's own newest one.  ``status`` is ``never`` for a location
    without observations, ``stale`` when it is more than ``max_hours_behind``
    hours behind, else ``fresh``.  The newest time overall is a scalar
    subquery; per-city maxima are a partial aggregation.
    """
    newest = silver.select(F.max("observed_at")).scalar()
    per_city = silver.filter(F.col("city").isNotNull()).groupBy("city").agg(
        F.max("observed_at").alias("last_observed_at"), F.count(F.lit(1)).alias("observations")
    )
    catalog = locations.select(F.col("name").alias("city"))
    joined = catalog.join(per_city, "city", "left")
    behind = (F.unix_micros(newest) - F.unix_micros("last_observed_at")) / F.lit(_HOUR_US)
    return joined.select(
        "city",
        "last_observed_at",
        F.coalesce(F.col("observations"), F.lit(0)).alias("observations"),
        behind.alias("hours_behind"),
        F.when(F.col("last_observed_at").isNull(), F.lit("never"))
        .when(behind > max_hours_behind, F.lit("stale"))
        .otherwise(F.lit("fresh"))
        .alias("status"),
    )


def temperature_anomalies(gold: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Gold hours whose mean temperature lies more than ``threshold`` standard deviations from the city's mean.

    City statistics come from one aggregation over the city's Gold hours
    (at most one row per hour), joined back on the city.  NaN and NULL hours
    are neither used for the statistics nor reported, nor are hours of a
    city whose temperatures do not vary.
    """
    valid = gold.filter(F.col("avg_temperature_c").isNotNull() & ~F.isnan("avg_temperature_c"))
    stats = valid.groupBy("city").agg(
        F.avg("avg_temperature_c").alias("city_mean_c"),
        F.stddev_samp("avg_temperature_c").alias("city_stddev_c"),
    )
    spread = F.col("city_stddev_c")
    scored = valid.join(stats, "city").withColumn(
        "z_score", F.when(spread > 0, (F.col("avg_temperature_c") - F.col("city_mean_c")) / spread)
    )
    return scored.filter(F.abs(F.col("z_score")) > threshold).select(
        "city", "hour_start", "avg_temperature_c", "city_mean_c", "city_stddev_c", "z_score"
    )
