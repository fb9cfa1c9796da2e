"""Operational monitors: stale locations and temperature anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import monitoring as m
from stratus.sources.tables import read_table


def stale_locations(spark: SparkSession, root: str) -> DataFrame:
    """Catalog locations whose newest Silver observation lags the newest overall, or that never reported."""
    return m.stale_locations(read_table(spark, root, "silver_weather"), read_table(spark, root, "locations"))


def temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Gold hours more than three standard deviations from their city's mean temperature."""
    return m.temperature_anomalies(read_table(spark, root, "hourly_weather"))
