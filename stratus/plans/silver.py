"""Silver jobs and reports: batch rebuild from Bronze, quality, completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import silver_reports as reports
from stratus.operators.dedup import earliest_copy_per_event
from stratus.operators.parse import observation_candidates, to_silver_columns
from stratus.operators.quality import quality_gate, quality_profile
from stratus.schemas import SILVER
from stratus.session import materialize, scratch_path
from stratus.sources.tables import read_table


def rebuild_silver(bronze: DataFrame) -> DataFrame:
    """Silver from the whole Bronze history, deterministically.

    Parse, keep rows with event_id, city and observed_at, then one row per
    event_id: earliest collected_at (NULL last), then smallest partition and
    offset.  No watermark, so late and far-future rows stay.
    """
    cands = observation_candidates(bronze, keep=["kafka_partition", "kafka_offset"])
    return to_silver_columns(earliest_copy_per_event(cands))


def write_silver(silver: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write Silver partitioned by observation_date.

    Rows are rebalanced by date: each date's rows go to few tasks, so a date
    folder gets few files, but adaptive execution splits a date holding a
    large share of all rows over several tasks instead of one.
    """
    (
        silver.hint("rebalance", "observation_date")
        .write.mode(mode)
        .partitionBy("observation_date")
        .parquet(path)
    )


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SILVER).parquet(path).select(*SILVER.fieldNames())


def recover_late(bronze: DataFrame, silver: DataFrame, path: str) -> DataFrame:
    """Append to the Silver files at ``path`` every observation of ``bronze`` that ``silver`` lacks; returns those rows.

    The stream drops what arrives behind its watermark, but Bronze still has
    it.  ``path`` must not be the stream's own folder: the stream keeps a log
    of its files there, and readers see no others.
    """
    missing = rebuild_silver(bronze).join(silver.select("event_id"), "event_id", "left_anti")
    late = materialize(missing.select(*SILVER.fieldNames()))
    write_silver(late, path, mode="append")
    return late


def silver_rebuild_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild Silver from all of Bronze and overwrite a date-partitioned Silver table."""
    path = scratch_path(spark, "silver-rebuild")
    write_silver(rebuild_silver(read_table(spark, root, "bronze_weather")), path)
    return read_silver(spark, path)


def silver_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Silver row count and rows breaking each quality rule, in one pass."""
    return quality_profile(read_table(spark, root, "silver_weather", missing_ok=True))


def silver_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The profile with ``passed`` and the first ``failed_rule``.

    ``stratus.operators.quality.enforce`` turns a failed row into an error.
    """
    return quality_gate(quality_profile(read_table(spark, root, "silver_weather", missing_ok=True)))


def invalid_temperature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows whose temperature is below -100, above 70 or NaN."""
    return reports.invalid_temperature_rows(read_table(spark, root, "silver_weather"))


def city_day_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct ids and observed hours of every Silver city-day."""
    return reports.city_day_completeness(read_table(spark, root, "silver_weather"))


def measure_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per city, how many Silver rows miss each measure."""
    return reports.measure_completeness(read_table(spark, root, "silver_weather"))


def daily_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each city's daily temperature, humidity, precipitation and peak wind straight from Silver."""
    return reports.daily_weather_summary(read_table(spark, root, "silver_weather"))


def weather_code_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each weather code per city and their share."""
    return reports.weather_code_frequency(read_table(spark, root, "silver_weather"))


def latest_observation_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Each city's most recent Silver observation."""
    return reports.latest_observation_by_city(read_table(spark, root, "silver_weather"))


def temperature_quantiles_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per city."""
    return reports.temperature_quantiles_by_city(read_table(spark, root, "silver_weather"))


def silver_dedup_across_writers(spark: SparkSession, root: str) -> DataFrame:
    """One Silver row per event id with the number of rows that carried it."""
    return reports.dedup_across_writers(read_table(spark, root, "silver_weather"))


def stream_backfill_overlap(spark: SparkSession, root: str) -> DataFrame:
    """City-days where streamed and backfilled Silver rows share event ids."""
    return reports.stream_backfill_overlap(read_table(spark, root, "silver_weather"))


def stream_archive_difference(spark: SparkSession, root: str) -> DataFrame:
    """How far streamed observations differ from archive values for the same time, per city and measure."""
    return reports.stream_archive_difference(read_table(spark, root, "silver_weather"))
