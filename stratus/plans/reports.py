"""Dashboard and coverage reports over the stored Gold hourly table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import gold_reports as g
from stratus.sources.tables import read_table


def _gold(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hourly_weather")


def gold_coverage_overall(spark: SparkSession, root: str) -> DataFrame:
    """First and last Gold hour and the number of Gold rows."""
    return g.coverage_overall(_gold(spark, root))


def gold_coverage_by_city(spark: SparkSession, root: str) -> DataFrame:
    """First and last Gold hour and number of Gold rows per city, ordered by city."""
    return g.coverage_by_city(_gold(spark, root))


def temperature_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean, minimum and maximum temperature of every city, in time order."""
    return g.temperature_evolution(_gold(spark, root))


def temperature_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Mean, lowest and highest temperature per city over all Gold hours."""
    return g.temperature_comparison(_gold(spark, root))


def daily_humidity(spark: SparkSession, root: str) -> DataFrame:
    """Mean relative humidity per city and UTC day from Gold."""
    return g.daily_humidity(_gold(spark, root))


def daily_precipitation(spark: SparkSession, root: str) -> DataFrame:
    """Total precipitation per city and UTC day from Gold."""
    return g.daily_precipitation(_gold(spark, root))


def daily_wind(spark: SparkSession, root: str) -> DataFrame:
    """Mean and peak wind speed per city and UTC day from Gold."""
    return g.daily_wind(_gold(spark, root))


def weather_trend_by_period(spark: SparkSession, root: str, grain: str = "month") -> DataFrame:
    """Gold hours rolled up to months (or days, weeks) per city."""
    return g.trend_by_period(_gold(spark, root), grain)


def missing_hours_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in each city's Gold history: missing hours and the longest run of them."""
    return g.missing_hours_by_city(_gold(spark, root))


def precipitation_spells(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive wet Gold hours per city with their length and total precipitation."""
    return g.precipitation_spells(_gold(spark, root))


def temperature_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 24-hour mean of hourly temperature per city."""
    return g.temperature_moving_average(_gold(spark, root))


def hottest_cities_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The three hottest cities of each UTC day by their highest hourly maximum."""
    return g.hottest_cities_by_day(_gold(spark, root))
