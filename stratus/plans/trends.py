"""Stored weather trends by day, month and year that follow the Gold table.

Day totals are made from Gold hours, month totals from day totals and year
totals from month totals.  The trend table remembers which version of Gold it
describes.  Following Gold means comparing that version with the latest one:
only dates whose files differ are read, and only their days, months and years
are written.  So it makes no difference whether hours were added, replaced or
taken back, nor how many refreshes lie between.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from stratus.functions.measures import null_to_zero, sum_parts, total
from stratus.plans.gold import refresh_gold, seeded_gold
from stratus.plans.gold_store import PARTITION, GoldTable
from stratus.plans.versions import Version, VersionedTable
from stratus.session import materialize, scratch_path
from stratus.sources.tables import read_table

GRAINS = ["day", "month", "year"]
_MEANS = {"temperature": "avg_temperature_c", "humidity": "avg_humidity_pct", "wind": "avg_wind_speed_kmh"}
_SUMMED = [f"{m}_{part}" for m in [*_MEANS, "rain"] for part in ("units", "rest")] + [f"{m}_hours" for m in _MEANS]
_EXTREMES = {"min_temperature_c": F.min, "max_temperature_c": F.max, "max_wind_speed_kmh": F.max}
_COUNTS = ["records_count", "hours"]

TREND = StructType(
    [StructField("city", StringType())]
    + [StructField(c, DoubleType() if c.endswith("rest") else LongType()) for c in _SUMMED]
    + [StructField(c, DoubleType()) for c in _EXTREMES]
    + [StructField(c, LongType()) for c in _COUNTS]
    + [StructField("grain", StringType()), StructField("period", DateType())]
)


def trend_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, TREND, ["grain", "period"])


def _extremes() -> list[Column]:
    return [aggregate(c).alias(c) for c, aggregate in _EXTREMES.items()]


def day_totals(gold: DataFrame) -> DataFrame:
    """Totals of the Gold hours of each city and UTC day."""
    parts = [part for m, column in _MEANS.items() for part in sum_parts(F.col(column), m)]
    return gold.groupBy("city", F.to_date("hour_start").alias("period")).agg(
        *parts,
        *sum_parts(null_to_zero(F.col("total_precipitation_mm")), "rain"),
        *[F.count(column).alias(f"{m}_hours") for m, column in _MEANS.items()],
        *_extremes(),
        F.sum("records_count").alias("records_count"),
        F.count("*").alias("hours"),
    ).withColumn("grain", F.lit("day")).select(*TREND.fieldNames())


def coarser(totals: DataFrame, grain: str) -> DataFrame:
    """Totals of ``totals`` by the longer period ``grain``."""
    period = F.trunc("period", grain).alias("period")
    sums = [F.sum(c).alias(c) for c in [*_SUMMED, *_COUNTS]]
    return totals.groupBy("city", period).agg(*sums, *_extremes()).withColumn("grain", F.lit(grain)).select(*TREND.fieldNames())


def follow_gold(trends: VersionedTable, gold: GoldTable) -> int:
    """Bring ``trends`` up to the latest version of ``gold``; returns the number of dates that differed."""
    now, base = gold.table.version(), trends.version() or Version()
    described = gold.table.version(base.note.get("gold", 0)) or Version()
    names = now.runs.keys() | described.runs.keys()
    days = sorted(name.removeprefix(f"{PARTITION}=") for name in names if now.runs.get(name) != described.runs.get(name))
    if not days:
        return 0
    changed = {"day": days, "month": sorted({day[:7] + "-01" for day in days}), "year": sorted({day[:4] + "-01-01" for day in days})}
    replaced = {f"grain={grain}/period={period}" for grain in GRAINS for period in changed[grain]}
    totals = [materialize(day_totals(gold.table.read([f"{PARTITION}={day}" for day in days], now)))]
    for finer, grain, digits in (("day", "month", 7), ("month", "year", 4)):
        # Periods of the finer grain that belong to a changed one but didn't change themselves.
        within = {period[:digits] for period in changed[grain]}
        other = [n for n in base.runs.keys() - replaced if n.startswith(f"grain={finer}/") and n.split("period=")[1][:digits] in within]
        totals.append(materialize(coarser(totals[-1].unionByName(trends.read(other, base)), grain)))
    trends.change(reduce(DataFrame.unionByName, totals), replaced, base, {"gold": now.number}, sort=["city"])
    return len(days)


def trend_rows(trends: VersionedTable) -> DataFrame:
    """Means, extremes and sums of every city, grain and period; means are those of the hourly values."""
    means = {m: (total(m) / F.nullif(F.col(f"{m}_hours"), F.lit(0))).alias(column) for m, column in _MEANS.items()}
    return trends.read().select(
        "city", "grain", F.col("period").cast("timestamp").alias("period_start"),
        means["temperature"], "min_temperature_c", "max_temperature_c", means["humidity"],
        total("rain").alias("total_precipitation_mm"), means["wind"], "max_wind_speed_kmh", *_COUNTS,
    )


def trend_tables_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stored trends by day, month and year after a refresh of Gold, of which they follow the changed dates."""
    gold = seeded_gold(spark, root)
    trends = trend_table(spark, scratch_path(spark, "trends"))
    follow_gold(trends, gold)
    refresh_gold(gold, read_table(spark, root, "silver_weather"))
    follow_gold(trends, gold)
    return trend_rows(trends)
