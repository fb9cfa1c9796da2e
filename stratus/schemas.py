"""Declared schemas of every table and wire format in the lake.

Readers use these instead of inferring, so a new file never changes a job's
types and no job pays for schema discovery over many files.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The ten measures of an observation: (Silver column, name in the weather API).
MEASURES: list[tuple[str, str]] = [
    ("temperature_c", "temperature_2m"),
    ("relative_humidity_pct", "relative_humidity_2m"),
    ("apparent_temperature_c", "apparent_temperature"),
    ("precipitation_mm", "precipitation"),
    ("rain_mm", "rain"),
    ("weather_code", "weather_code"),
    ("cloud_cover_pct", "cloud_cover"),
    ("surface_pressure_hpa", "surface_pressure"),
    ("wind_speed_kmh", "wind_speed_10m"),
    ("wind_direction_deg", "wind_direction_10m"),
]
MEASURE_COLUMNS: list[str] = [silver for silver, _ in MEASURES]


def _fields(*pairs) -> list[StructField]:
    return [StructField(name, dtype, True) for name, dtype in pairs]


LOCATION = StructType(
    _fields(
        ("name", StringType()),
        ("display_name", StringType()),
        ("latitude", DoubleType()),
        ("longitude", DoubleType()),
    )
)

# Records of the observation topic, as a Kafka source delivers them.
MESSAGE = StructType(
    _fields(
        ("key", BinaryType()),
        ("value", BinaryType()),
        ("topic", StringType()),
        ("partition", IntegerType()),
        ("offset", LongType()),
        ("timestamp", TimestampType()),
    )
)

BRONZE = StructType(
    _fields(
        ("event_key", StringType()),
        ("raw_payload", StringType()),
        ("kafka_topic", StringType()),
        ("kafka_partition", IntegerType()),
        ("kafka_offset", LongType()),
        ("kafka_timestamp", TimestampType()),
        ("ingested_at", TimestampType()),
    )
)

RECORD_KEY: list[str] = ["kafka_topic", "kafka_partition", "kafka_offset"]

# The event JSON: identity, location, both times as text, and the ten measures.
EVENT_JSON = StructType(
    _fields(
        ("event_id", StringType()),
        ("city", StringType()),
        ("display_name", StringType()),
        ("latitude", DoubleType()),
        ("longitude", DoubleType()),
        ("observed_at", StringType()),
        ("collected_at", StringType()),
    )
    + _fields(*[(m, DoubleType()) for m in MEASURE_COLUMNS])
)

SILVER_COLUMNS: list[str] = (
    ["event_id", "city", "display_name", "latitude", "longitude", "observed_at", "collected_at"]
    + MEASURE_COLUMNS
    + ["observation_date"]
)

SILVER = StructType(
    _fields(
        ("event_id", StringType()),
        ("city", StringType()),
        ("display_name", StringType()),
        ("latitude", DoubleType()),
        ("longitude", DoubleType()),
        ("observed_at", TimestampType()),
        ("collected_at", TimestampType()),
    )
    + _fields(*[(m, DoubleType()) for m in MEASURE_COLUMNS])
    + _fields(("observation_date", DateType()))
)

# Stored Silver also records which file (relative to the Silver root) held each row.
SILVER_STORED = StructType(SILVER.fields + [StructField("source_file", StringType(), True)])

GOLD_KEY: list[str] = ["city", "hour_start"]
GOLD_MEASURES: list[str] = [
    "avg_temperature_c",
    "min_temperature_c",
    "max_temperature_c",
    "avg_humidity_pct",
    "total_precipitation_mm",
    "avg_wind_speed_kmh",
    "max_wind_speed_kmh",
]
GOLD = StructType(
    _fields(
        ("city", StringType()),
        ("display_name", StringType()),
        ("hour_start", TimestampType()),
    )
    + _fields(*[(m, DoubleType()) for m in GOLD_MEASURES])
    + _fields(("records_count", LongType()), ("updated_at", TimestampType()))
)
GOLD_COLUMNS: list[str] = [f.name for f in GOLD.fields]

QUALITY_PROFILE = StructType(
    _fields(
        ("total_rows", LongType()),
        ("null_event_id", LongType()),
        ("null_city", LongType()),
        ("null_observed_at", LongType()),
        ("invalid_temperature", LongType()),
    )
)

CURRENT_RESPONSE = StructType(
    _fields(
        ("location", StringType()),
        ("requested_at", TimestampType()),
        ("attempt", IntegerType()),
        ("status", IntegerType()),
        ("body", StringType()),
        ("error", StringType()),
    )
)

HOURLY = StructType(
    _fields(("time", ArrayType(StringType())))
    + _fields(
        *[
            (api, ArrayType(IntegerType() if api == "weather_code" else DoubleType()))
            for _, api in MEASURES
        ]
    )
)

ARCHIVE_RESPONSE = StructType(
    _fields(
        ("location", StringType()),
        ("start_date", StringType()),
        ("end_date", StringType()),
        ("requested_at", TimestampType()),
        ("status", IntegerType()),
        ("error", StringType()),
        ("latitude", DoubleType()),
        ("longitude", DoubleType()),
        ("hourly", HOURLY),
    )
)

# Recorded answers of both endpoints, for replaying them offline.
CURRENT_RECORDING = StructType(
    _fields(
        ("location", StringType()),
        ("polled_at", TimestampType()),
        ("attempt", IntegerType()),
        ("delay_ms", IntegerType()),
        ("status", IntegerType()),
        ("body", StringType()),
    )
)
ARCHIVE_RECORDING = StructType(
    _fields(
        ("location", StringType()),
        ("start_date", StringType()),
        ("end_date", StringType()),
        ("delay_ms", IntegerType()),
        ("status", IntegerType()),
        ("body", StringType()),
    )
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "current_recordings": CURRENT_RECORDING,
    "archive_recordings": ARCHIVE_RECORDING,
    "locations": LOCATION,
    "topic_messages": MESSAGE,
    "bronze_weather": BRONZE,
    "silver_weather": SILVER_STORED,
    "hourly_weather": GOLD,
    "current_responses": CURRENT_RESPONSE,
    "archive_responses": ARCHIVE_RESPONSE,
}

__all__ = [
    "ARCHIVE_RESPONSE",
    "BRONZE",
    "CURRENT_RESPONSE",
    "EVENT_JSON",
    "GOLD",
    "GOLD_COLUMNS",
    "GOLD_KEY",
    "GOLD_MEASURES",
    "HOURLY",
    "LOCATION",
    "MEASURES",
    "MEASURE_COLUMNS",
    "MESSAGE",
    "QUALITY_PROFILE",
    "RECORD_KEY",
    "SILVER",
    "SILVER_COLUMNS",
    "SILVER_STORED",
    "TABLE_SCHEMAS",
]
