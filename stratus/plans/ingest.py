"""Checks and monitoring reports over Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import ingest_reports as r
from stratus.operators.parse import bronze_rejects as rejects
from stratus.operators.parse import one_row_per_record, parse_payload
from stratus.schemas import RECORD_KEY
from stratus.session import scratch_path
from stratus.sources.tables import read_table


def _bronze(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_weather")


def parse_bronze_payload(spark: SparkSession, root: str) -> DataFrame:
    """Every Bronze record, once, with its payload parsed into typed columns."""
    bronze = _bronze(spark, root)
    records = one_row_per_record(bronze.select(*RECORD_KEY, "raw_payload"))
    return parse_payload(records, keep=list(RECORD_KEY))


def bronze_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the Bronze records Silver rejects, with the reason, to a quarantine table."""
    path = scratch_path(spark, "bronze-quarantine")
    rejects(_bronze(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def busiest_locations(spark: SparkSession, root: str) -> DataFrame:
    """The ten message keys with the most Bronze rows and their share of all rows, to see skew by city."""
    return r.busiest_keys(_bronze(spark, root))


def offset_gap_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing and repeated offsets per topic partition in Bronze."""
    return r.offset_gaps(_bronze(spark, root))


def ingest_latency_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Per city, seconds from collection to the broker and from the broker to Bronze."""
    return r.ingest_latency(_bronze(spark, root))


def duplicate_poll_summary(spark: SparkSession, root: str) -> DataFrame:
    """Messages, distinct events and the share of repeated polls per city and observation date."""
    return r.duplicate_polls(_bronze(spark, root))


def event_id_check(spark: SparkSession, root: str) -> DataFrame:
    """Bronze events whose id is not the hash of their city and observation time text."""
    return r.event_id_mismatches(_bronze(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Bronze observations that arrived 30 minutes or more behind the newest observation already received."""
    return r.late_arrivals(_bronze(spark, root))


def watermark_dropped_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per city, Bronze candidates and the rows the Silver stream drops behind its watermark."""
    return r.watermark_drops(_bronze(spark, root))


def unknown_and_silent_locations(spark: SparkSession, root: str) -> DataFrame:
    """Reporting cities missing from the catalog and catalog locations that never report."""
    return r.unknown_and_silent(_bronze(spark, root), read_table(spark, root, "locations"))


def distinct_events_per_day_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct observation events per observation date, with exact message counts."""
    return r.approx_events_per_day(_bronze(spark, root))


def reporting_cities_per_hour_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of reporting cities per UTC hour."""
    return r.approx_cities_per_hour(_bronze(spark, root))
