"""Polling every catalog location on a fixed pause, as an unbounded stream of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stratus.operators.current import encode_message, normalize_current
from stratus.sinks import publish_messages
from stratus.sources.weather_api import Transport, fetch_current, http_get


def poll_once(locations: DataFrame, transport: Transport = http_get, **fetch_options) -> DataFrame:
    """One pass over the catalog: fetch with retries, keep usable answers, build events."""
    responses = fetch_current(locations, transport, **fetch_options)
    return normalize_current(responses, locations)


def current_poll_stream(
    spark: SparkSession,
    locations: DataFrame,
    checkpoint: str,
    topic: str,
    interval_seconds: int = 60,
    transport: Transport = http_get,
    bootstrap_servers: str | None = None,
    topic_path: str | None = None,
    **fetch_options,
) -> StreamingQuery:
    """Start an unbounded stream: every ``interval_seconds`` poll all locations and publish the events.

    A rate source provides the ticks; each micro-batch runs one distributed
    pass over the catalog and publishes its events keyed by city.  A failing
    location only loses its own event for that pass.
    """

    def each_tick(_ticks: DataFrame, _batch_id: int) -> None:
        events = poll_once(locations, transport, **fetch_options)
        publish_messages(encode_message(events), topic, bootstrap_servers=bootstrap_servers, path=topic_path)

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (
        ticks.writeStream.foreachBatch(each_tick)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{int(interval_seconds)} seconds")
        .start()
    )
