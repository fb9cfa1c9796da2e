"""Current-conditions responses: events, topic messages and fetch health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.ids import event_id
from stratus.functions.payload import number, text, with_object
from stratus.functions.times import utc_iso_text
from stratus.schemas import MEASURES

EVENT_FIELDS: list[str] = [
    "event_id",
    "city",
    "display_name",
    "latitude",
    "longitude",
    "observed_at",
    "collected_at",
] + [silver for silver, _ in MEASURES]


#: The part of a response body that is read.
_BODY = f"struct<current: struct<{', '.join(f'{name}: variant' for name in ['time', *(api for _, api in MEASURES)])}>>"


def with_current(responses: DataFrame) -> DataFrame:
    """Append ``_current``, the body's block of that name, and ``_time``, its time if that is text."""
    parsed = with_object(responses, F.col("body"), _BODY, "_body")
    return parsed.withColumn("_current", F.col("_body.current")).withColumn("_time", text(F.col("_current.time")))


def usable() -> Column:
    """A 200 answer whose body holds ``current.time``."""
    return F.coalesce((F.col("status") == 200) & F.col("_time").isNotNull(), F.lit(False))


def normalize_current(responses: DataFrame, locations: DataFrame, collected_at: Column | None = None) -> DataFrame:
    """Observation events from polled responses, one per usable response of a catalog location.

    Location columns come from the catalog, not the body.  ``observed_at`` is
    the response's time text unchanged and the id hashes it with the city.
    Absent or non-numeric measures are NULL.  ``collected_at`` is ISO-8601
    UTC text of the collection time (the request time unless given).
    """
    catalog = locations.select(
        F.col("name").alias("location"), "display_name", F.col("latitude").cast("double"), F.col("longitude").cast("double")
    )
    good = with_current(responses).filter(usable()).join(catalog, "location")
    clock = collected_at if collected_at is not None else F.col("requested_at")
    return good.select(
        F.col("location").alias("key"),
        event_id(F.col("location"), F.col("_time")).alias("event_id"),
        F.col("location").alias("city"),
        "display_name",
        "latitude",
        "longitude",
        F.col("_time").alias("observed_at"),
        utc_iso_text(clock).alias("collected_at"),
        *[number(F.col(f"_current.{api}")).alias(silver) for silver, api in MEASURES],
    )


def encode_message(events: DataFrame) -> DataFrame:
    """Topic records for events: key is the city, value the whole event as JSON with explicit nulls."""
    value = F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    return events.select(F.col("city").cast("binary").alias("key"), value.cast("binary").alias("value"))


def fetch_failures(responses: DataFrame) -> DataFrame:
    """Per location: attempts, successes, timeouts, HTTP errors, give-ups and usable answers."""
    status = F.col("status")
    failed = status.isNull() | (status != 200)
    return with_current(responses).groupBy("location").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status == 200).alias("successes"),
        F.count_if(status.isNull()).alias("timeouts"),
        F.count_if(status.isNotNull() & (status != 200)).alias("http_errors"),
        F.count_if(failed & (F.col("attempt") == 3)).alias("gave_up"),
        F.count_if(usable()).alias("usable"),
    )
