"""Current-conditions collection: events from polled responses, fetch health, the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators.catalog import display_name_issues
from stratus.operators.current import encode_message, fetch_failures, normalize_current
from stratus.session import scratch_path
from stratus.sources.tables import load_locations, read_table, table_path
from stratus.sinks import publish_messages


def location_catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """The location catalog, unchanged; fails when it is missing or empty."""
    return load_locations(spark, table_path(root, "locations"))


def catalog_display_name_issues(spark: SparkSession, root: str) -> DataFrame:
    """Catalog display names that are missing or not NFC, trimmed and single-spaced, with the canonical form."""
    return display_name_issues(read_table(spark, root, "locations"))


def fetch_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per polled location: attempts, successes, timeouts, HTTP errors, give-ups and usable answers."""
    return fetch_failures(read_table(spark, root, "current_responses"))


def collect_current_events(spark: SparkSession, root: str) -> DataFrame:
    """Events from every usable polled response, published keyed by city; returns the events."""
    locations = load_locations(spark, table_path(root, "locations"))
    events_path = scratch_path(spark, "current-events")
    normalize_current(read_table(spark, root, "current_responses"), locations).write.parquet(events_path)
    events = spark.read.parquet(events_path)
    publish_messages(encode_message(events), topic="weather.observations", path=scratch_path(spark, "topic"))
    return events
