"""Reports computed directly from Silver observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.measures import null_to_zero, out_of_range
from stratus.functions.times import hour_bucket
from stratus.operators.dedup import first_per_key
from stratus.schemas import MEASURE_COLUMNS


def _with_city(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("city").isNotNull())


def city_day_completeness(silver: DataFrame) -> DataFrame:
    """Rows, distinct ids and observed hours per (city, observation_date)."""
    hours = F.count_distinct(hour_bucket(F.col("observed_at"))).cast("int")
    return (
        _with_city(silver)
        .groupBy("city", "observation_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("event_id").alias("distinct_ids"),
            hours.alias("hours_observed"),
        )
        .withColumn("missing_hours", (F.lit(24) - F.col("hours_observed")).cast("int"))
    )


def measure_completeness(silver: DataFrame) -> DataFrame:
    """Per city: all rows and, for each measure, the rows where it is NULL (NaN is a value)."""
    return (
        _with_city(silver)
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count_if(F.col(m).isNull()).alias(f"null_{m}") for m in MEASURE_COLUMNS],
        )
    )


def daily_weather_summary(silver: DataFrame) -> DataFrame:
    """Per (city, observation_date) straight from Silver, repeats included."""
    return (
        _with_city(silver)
        .groupBy("city", "observation_date")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.min("temperature_c").alias("min_temperature_c"),
            F.avg("temperature_c").alias("avg_temperature_c"),
            F.max("temperature_c").alias("max_temperature_c"),
            F.avg("relative_humidity_pct").alias("avg_humidity_pct"),
            F.sum(null_to_zero(F.col("precipitation_mm"))).alias("total_precipitation_mm"),
            F.max("wind_speed_kmh").alias("max_wind_speed_kmh"),
        )
    )


def weather_code_frequency(silver: DataFrame) -> DataFrame:
    """Occurrences of each weather code per city and their share of the city's rows.

    The share's denominator is a window over the already aggregated
    (city, code) rows, at most a few hundred per city, never over raw rows.
    """
    counts = _with_city(silver).groupBy("city", "weather_code").agg(F.count(F.lit(1)).alias("observations"))
    city_rows = F.sum("observations").over(Window.partitionBy("city"))
    return counts.withColumn("share", F.col("observations") / city_rows)


def latest_observation_by_city(silver: DataFrame) -> DataFrame:
    """Each city's row with the latest observed_at, then latest collected_at (NULL last)."""
    cols = [
        "city",
        "observed_at",
        "collected_at",
        "temperature_c",
        "relative_humidity_pct",
        "precipitation_mm",
        "wind_speed_kmh",
        "weather_code",
    ]
    order = [
        -F.unix_micros("observed_at"),
        F.col("collected_at").isNull(),
        -F.unix_micros("collected_at"),
    ]
    return first_per_key(_with_city(silver).select(*cols), ["city"], order)


def temperature_quantiles_by_city(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per city, exact value count.

    ``percentile_approx`` keeps a bounded sketch per city and merges sketches
    across tasks, so a city with billions of rows costs no more memory than a
    small one.  With the default accuracy the rank error is at most n/10000.
    """
    values = _with_city(silver).filter(F.col("temperature_c").isNotNull() & ~F.isnan("temperature_c"))
    q = F.percentile_approx("temperature_c", [0.1, 0.5, 0.9], accuracy)
    return (
        values.groupBy("city")
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("value_count"))
        .select(
            "city",
            F.col("_q")[0].alias("p10_temperature_c"),
            F.col("_q")[1].alias("p50_temperature_c"),
            F.col("_q")[2].alias("p90_temperature_c"),
            "value_count",
        )
    )


def invalid_temperature_rows(silver: DataFrame) -> DataFrame:
    """Silver rows whose temperature is below -100, above 70 or NaN."""
    return silver.filter(out_of_range(F.col("temperature_c"))).select(
        "event_id", "city", "observed_at", "temperature_c", "source_file"
    )


def dedup_across_writers(silver: DataFrame) -> DataFrame:
    """One row per non-NULL event_id with the number of Silver rows that carried it.

    Of several copies the one from the lexically smallest source file wins.
    """
    rows = silver.filter(F.col("event_id").isNotNull())
    return first_per_key(rows, ["event_id"], [F.col("source_file")], count_as="copies")


def is_backfilled(source_file) -> F.Column:
    """A Silver row came from the backfill when its file name starts with ``backfill-``."""
    return F.element_at(F.split(source_file, "/"), -1).startswith("backfill-")


def stream_backfill_overlap(silver: DataFrame) -> DataFrame:
    """City-days where streamed and backfilled rows share event ids.

    Two aggregations: per (city, day, id) the rows of each kind, then per
    (city, day) the totals and the ids seen by both writers.
    """
    rows = silver.filter(F.col("event_id").isNotNull() & F.col("city").isNotNull())
    backfilled = is_backfilled(F.col("source_file"))
    per_id = rows.groupBy("city", "observation_date", "event_id").agg(
        F.count_if(~backfilled).alias("s"), F.count_if(backfilled).alias("b")
    )
    return (
        per_id.groupBy("city", "observation_date")
        .agg(
            F.sum("s").alias("streamed_rows"),
            F.sum("b").alias("backfilled_rows"),
            F.count_if((F.col("s") > 0) & (F.col("b") > 0)).alias("shared_ids"),
        )
        .filter(F.col("shared_ids") > 0)
    )


def stream_archive_difference(silver: DataFrame) -> DataFrame:
    """Per city and measure, how far streamed values differ from archive values for the same time.

    Values that aren't finite and impossible temperatures are left out.  Several
    rows of one kind for one time count as their mean.
    """
    measures = ["temperature_c", "relative_humidity_pct", "precipitation_mm", "wind_speed_kmh"]
    infinity = F.lit(float("inf"))
    finite = lambda c: F.when((F.abs(F.col(c)) < infinity) & ~(out_of_range(F.col(c)) if c == "temperature_c" else F.lit(False)), F.col(c))
    archived = F.coalesce(is_backfilled(F.col("source_file")), F.lit(False))
    means = [F.avg(F.when(kind, finite(c))).alias(f"{name}_{c}") for c in measures for name, kind in (("s", ~archived), ("a", archived))]
    times = _with_city(silver).groupBy("city", "observed_at").agg(*means)
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"s_{c}").alias("streamed"), F.col(f"a_{c}").alias("archived")) for c in measures])
    pairs = times.select("city", F.inline(values)).where("streamed IS NOT NULL AND archived IS NOT NULL")
    return pairs.groupBy("city", "measure").agg(
        F.count("*").alias("pairs"),
        F.avg("streamed").alias("stream_mean"),
        F.avg("archived").alias("archive_mean"),
        F.avg(F.abs(F.col("streamed") - F.col("archived"))).alias("mean_abs_difference"),
    )
