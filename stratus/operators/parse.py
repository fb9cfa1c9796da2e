"""From raw messages to typed observations: envelope, parse, validate, reject."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stratus.functions.payload import computed_once, number, text, with_object
from stratus.operators.dedup import drop_rare_copies
from stratus.functions.times import iso_text_to_utc
from stratus.schemas import EVENT_JSON, RECORD_KEY, SILVER_COLUMNS

REQUIRED_KEYS: list[str] = ["event_id", "city", "observed_at"]
_EVENT = f"struct<{', '.join(f'{name}: variant' for name in EVENT_JSON.fieldNames())}>"


def bronze_envelope(messages: DataFrame, landed_at: Column | None = None) -> DataFrame:
    """Topic records -> Bronze rows.  Decodes key and value as UTF-8 text, keeps
    topic, partition, offset and broker time, stamps the landing time.  No row
    is dropped, parsed or deduplicated."""
    return messages.select(
        F.col("key").cast("string").alias("event_key"),
        F.col("value").cast("string").alias("raw_payload"),
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        (landed_at if landed_at is not None else F.current_timestamp()).alias("ingested_at"),
    )


def parse_payload(bronze: DataFrame, keep: list[str] | None = None, keep_time_text: bool = False) -> DataFrame:
    """Parse every Bronze payload into typed observation columns.

    Adds ``parsed`` (the payload is one JSON object), the 17 event fields with
    ``observed_at``/``collected_at`` as UTC timestamps, and ``observation_date``.
    Rows whose payload is not an object have NULL fields, and so has a field of
    another type than its column.  Columns listed in
    ``keep`` are carried through from Bronze.  With ``keep_time_text`` the raw
    ``observed_at`` text is kept as ``observed_at_text``.
    """
    keep = list(keep or [])
    staged = with_object(bronze.select(*keep, F.col("raw_payload").alias("_raw")), F.col("_raw"), _EVENT, "_event")
    event = F.col("_event")
    fields = {f.name: (text if f.dataType == StringType() else number)(event.getField(f.name)) for f in EVENT_JSON.fields}
    texts = {"observed_at_text": fields.pop("observed_at"), "_collected": fields.pop("collected_at")}
    read = computed_once(staged.select(*keep, "_event"), parsed=event.isNotNull(), **fields, **texts)
    times = {"observed_at": iso_text_to_utc(F.col("observed_at_text")), "collected_at": iso_text_to_utc(F.col("_collected"))}
    out = [
        *keep,
        "parsed",
        *EVENT_JSON.fieldNames(),
        F.to_date("observed_at").alias("observation_date"),
    ]
    if keep_time_text:
        out.append("observed_at_text")
    return computed_once(read, **times).select(*out)


def has_required_keys(df: DataFrame) -> Column:
    """event_id, city and observed_at all present (empty strings pass)."""
    cond = F.lit(True)
    for name in REQUIRED_KEYS:
        cond = cond & F.col(name).isNotNull()
    return cond


def require_keys(parsed: DataFrame) -> DataFrame:
    """Keep parsed rows whose event_id, city and observed_at are all non-NULL."""
    return parsed.filter(has_required_keys(parsed))


def one_row_per_record(bronze: DataFrame) -> DataFrame:
    """Collapse records landed more than once (same topic, partition and offset).

    Only the record keys are shuffled to find the repeated records; records
    landed once (nearly all) pass through without their payloads ever
    leaving the scan task.  Of a repeated record the earliest landing wins
    and, among copies landed at once, one that carries a payload beats an
    empty one.
    """
    others = [c for c in bronze.columns if c not in RECORD_KEY]
    if not others:
        return bronze.dropDuplicates(RECORD_KEY)
    order = []
    if "ingested_at" in others:
        order.append(F.col("ingested_at"))
    if "raw_payload" in others:
        order += [F.col("raw_payload").isNull(), F.col("raw_payload")]
    return drop_rare_copies(bronze, RECORD_KEY, order or [F.lit(0)])


def observation_candidates(bronze: DataFrame, keep: list[str] | None = None, keep_time_text: bool = False) -> DataFrame:
    """Bronze records (each counted once) whose payload yields event_id, city and observed_at."""
    keep = list(dict.fromkeys(list(RECORD_KEY) + list(keep or [])))
    records = one_row_per_record(bronze.select(*keep, "raw_payload"))
    return require_keys(parse_payload(records, keep=keep, keep_time_text=keep_time_text))


def reject_reason(parsed: DataFrame) -> Column:
    """Why a parsed row never reaches Silver, or NULL when it does."""
    return (
        F.when(~F.col("parsed"), F.lit("not_json"))
        .when(F.col("event_id").isNull(), F.lit("missing_event_id"))
        .when(F.col("city").isNull(), F.lit("missing_city"))
        .when(F.col("observed_at").isNull(), F.lit("bad_observed_at"))
    )


def bronze_rejects(bronze: DataFrame) -> DataFrame:
    """Bronze records (each counted once) that never reach Silver, with the first reason."""
    keep = RECORD_KEY + ["event_key", "raw_payload"]
    records = one_row_per_record(bronze.select(*keep))
    parsed = parse_payload(records, keep=keep)
    return (
        parsed.withColumn("reason", reject_reason(parsed))
        .filter(F.col("reason").isNotNull())
        .select(*RECORD_KEY, "event_key", "raw_payload", "reason")
    )


def to_silver_columns(df: DataFrame) -> DataFrame:
    return df.select(*SILVER_COLUMNS)
