"""Coverage, dashboard and trend reports over the Gold hourly table.

Means above the hourly grain are unweighted means of hourly values.  Windows
here are partitioned by city over Gold rows, and a city holds at most one
Gold row per hour (8,760 a year) however many observations feed it, so no
window partition grows with the observation volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.measures import null_to_zero

_HOUR_US = 3_600_000_000


def coverage_overall(gold: DataFrame) -> DataFrame:
    """First and last hour and number of Gold rows; NULL, NULL, 0 for no rows."""
    return gold.agg(
        F.min("hour_start").alias("first_record"),
        F.max("hour_start").alias("last_record"),
        F.count(F.lit(1)).alias("total_records"),
    )


def coverage_by_city(gold: DataFrame) -> DataFrame:
    """coverage_overall per city, ordered by city (code point order)."""
    return (
        gold.groupBy("city")
        .agg(
            F.min("hour_start").alias("first_record"),
            F.max("hour_start").alias("last_record"),
            F.count(F.lit(1)).alias("total_records"),
        )
        .orderBy("city")
    )


def temperature_evolution(gold: DataFrame) -> DataFrame:
    """Hourly mean, min and max temperature of every city, ordered by city and hour."""
    return gold.select(
        "city", "hour_start", "avg_temperature_c", "min_temperature_c", "max_temperature_c"
    ).orderBy("city", "hour_start")


def temperature_comparison(gold: DataFrame) -> DataFrame:
    """Per city: mean of hourly means, lowest minimum, highest maximum, Gold rows."""
    return gold.groupBy("city").agg(
        F.avg("avg_temperature_c").alias("mean_temperature_c"),
        F.min("min_temperature_c").alias("lowest_temperature_c"),
        F.max("max_temperature_c").alias("highest_temperature_c"),
        F.count(F.lit(1)).alias("hours"),
    )


def _daily(gold: DataFrame, *aggs) -> DataFrame:
    return gold.groupBy("city", F.to_date("hour_start").alias("day")).agg(*aggs, F.count(F.lit(1)).alias("hours"))


def daily_humidity(gold: DataFrame) -> DataFrame:
    return _daily(gold, F.avg("avg_humidity_pct").alias("avg_humidity_pct"))


def daily_precipitation(gold: DataFrame) -> DataFrame:
    return _daily(gold, F.sum(null_to_zero(F.col("total_precipitation_mm"))).alias("total_precipitation_mm"))


def daily_wind(gold: DataFrame) -> DataFrame:
    return _daily(
        gold,
        F.avg("avg_wind_speed_kmh").alias("avg_wind_speed_kmh"),
        F.max("max_wind_speed_kmh").alias("max_wind_speed_kmh"),
    )


PERIOD_GRAINS = ("day", "week", "month", "quarter", "year")


def trend_by_period(gold: DataFrame, grain: str = "month") -> DataFrame:
    """Gold hours rolled up to a coarser UTC period per city (weeks start on Monday)."""
    if grain not in PERIOD_GRAINS:
        raise ValueError(f"grain must be one of {PERIOD_GRAINS}, not {grain!r}")
    return gold.groupBy("city", F.date_trunc(grain, "hour_start").alias("period_start")).agg(
        F.avg("avg_temperature_c").alias("avg_temperature_c"),
        F.min("min_temperature_c").alias("min_temperature_c"),
        F.max("max_temperature_c").alias("max_temperature_c"),
        F.avg("avg_humidity_pct").alias("avg_humidity_pct"),
        F.sum(null_to_zero(F.col("total_precipitation_mm"))).alias("total_precipitation_mm"),
        F.avg("avg_wind_speed_kmh").alias("avg_wind_speed_kmh"),
        F.max("max_wind_speed_kmh").alias("max_wind_speed_kmh"),
        F.sum("records_count").alias("records_count"),
        F.count(F.lit(1)).alias("hours"),
    )


def missing_hours_by_city(gold: DataFrame) -> DataFrame:
    """Per city: span, present and missing hours, and the longest run of missing hours."""
    by_time = Window.partitionBy("city").orderBy("hour_start")
    hours = gold.select("city", "hour_start").withColumn("_prev", F.lag("hour_start").over(by_time))
    gap = ((F.unix_micros("hour_start") - F.unix_micros("_prev")) / F.lit(_HOUR_US)).cast("long") - 1
    gaps = hours.withColumn("_gap", gap).withColumn(
        "_gap_start", F.col("_prev") + F.expr("INTERVAL 1 HOUR")
    )
    longest = F.max_by(
        F.struct("_gap", "_gap_start"),
        F.struct(F.col("_gap"), -F.unix_micros("_gap_start")),
    )
    agg = gaps.groupBy("city").agg(
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        F.count(F.lit(1)).alias("present_hours"),
        F.count_distinct("hour_start").alias("_distinct"),
        longest.alias("_longest"),
    )
    span = (F.unix_micros("last_hour") - F.unix_micros("first_hour")) / F.lit(_HOUR_US)
    has_gap = F.coalesce(F.col("_longest._gap"), F.lit(0)) > 0
    return agg.select(
        "city",
        "first_hour",
        "last_hour",
        "present_hours",
        (F.floor(span).cast("long") + 1 - F.col("_distinct")).alias("missing_hours"),
        F.when(has_gap, F.col("_longest._gap")).otherwise(F.lit(0)).cast("long").alias("longest_gap_hours"),
        F.when(has_gap, F.col("_longest._gap_start")).alias("gap_start"),
    )


def precipitation_spells(gold: DataFrame) -> DataFrame:
    """Maximal runs of consecutive wet hours (precipitation above 0) per city.

    Gaps-and-islands: among wet hours ordered by time, hour number minus row
    number is constant within a run of consecutive hours.
    """
    wet = gold.filter(F.col("total_precipitation_mm") > 0).select("city", "hour_start", "total_precipitation_mm")
    order = Window.partitionBy("city").orderBy("hour_start")
    hour_no = F.floor(F.unix_micros("hour_start") / F.lit(_HOUR_US)).cast("long")
    islands = wet.withColumn("_run", hour_no - F.row_number().over(order))
    return islands.groupBy("city", "_run").agg(
        F.min("hour_start").alias("spell_start"),
        F.max("hour_start").alias("spell_end"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("total_precipitation_mm").alias("total_precipitation_mm"),
    ).drop("_run")


def temperature_moving_average(gold: DataFrame, hours: int = 24) -> DataFrame:
    """Trailing mean of hourly mean temperature over (hour_start - hours, hour_start], by time."""
    frame = (
        Window.partitionBy("city")
        .orderBy(F.unix_micros("hour_start"))
        .rangeBetween(-(hours * _HOUR_US) + 1, 0)
    )
    return gold.select(
        "city",
        "hour_start",
        "avg_temperature_c",
        F.avg("avg_temperature_c").over(frame).alias("mean_24h_temperature_c"),
        F.count("avg_temperature_c").over(frame).alias("window_hours"),
    )


def hottest_cities_by_day(gold: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` hottest cities of each UTC day by their highest hourly maximum.

    The ranking window runs over one row per (day, city), already aggregated.
    """
    peaks = (
        gold.filter(F.col("max_temperature_c").isNotNull() & ~F.isnan("max_temperature_c"))
        .groupBy(F.to_date("hour_start").alias("day"), "city")
        .agg(F.max("max_temperature_c").alias("peak_temperature_c"))
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("peak_temperature_c"), F.asc("city")))
    return (
        peaks.withColumn("rank", rank.cast("int"))
        .filter(F.col("rank") <= top)
        .select("day", "rank", "city", "peak_temperature_c")
    )
