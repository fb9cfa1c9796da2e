"""Time parsing and bucketing.  All results are UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ISO-8601 shapes: date, 'T', hh:mm, then optionally :ss with an optional
# fraction and an optional zone (Z or +hh:mm / -hh:mm).  A zone directly after
# hh:mm is not accepted, nor is anything after the end, not even a line break.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?(?![\s\S])"


def iso_text_to_utc(text: Column) -> Column:
    """Parse ISO-8601 text to a timestamp; zone-less text is UTC.

    Text of another shape, or naming an impossible date or time, gives NULL
    rather than failing the job.  Requires a UTC session time zone.
    """
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def hour_bucket(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.date_trunc("hour", ts)


def utc_iso_text(ts: Column) -> Column:
    """ISO-8601 UTC text with microseconds, e.g. ``2026-02-21T18:15:04.123456+00:00``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
