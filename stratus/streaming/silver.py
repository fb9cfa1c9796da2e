"""Silver cleaning stream: parse, validate, watermark and deduplicate Bronze messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stratus.operators.parse import parse_payload, require_keys, to_silver_columns


def clean_stream(
    bronze: DataFrame,
    delay: str = "30 minutes",
    keys: Sequence[str] = ("event_id",),
    bounded_state: bool = False,
) -> DataFrame:
    """Bronze stream -> Silver rows.

    Rows whose payload is not an object or lacks event_id, city or a valid
    observed_at never leave Bronze.  One watermark on observed_at, ``delay``
    behind the newest observation, serves all cities; rows at or behind it are
    dropped.  The first row per ``keys`` is kept.

    By default an id is remembered for good, so no id is ever written twice,
    even a malformed one that reappears days later; that state grows with the
    number of ids (use the RocksDB state store at scale).  With
    ``bounded_state`` the stream uses ``dropDuplicatesWithinWatermark``, which
    forgets an id once the watermark has passed it: state stays bounded by
    the delay, and the result is the same for every id that really is the
    hash of its city and time.
    """
    parsed = require_keys(parse_payload(bronze))
    watermarked = to_silver_columns(parsed).withWatermark("observed_at", delay)
    if bounded_state:
        return watermarked.dropDuplicatesWithinWatermark(list(keys))
    return watermarked.dropDuplicates(list(keys))


def silver_stream_query(
    bronze: DataFrame,
    silver_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    delay: str = "30 minutes",
    name: str | None = None,
    bounded_state: bool = False,
) -> StreamingQuery:
    """Start the cleaning stream, appending Silver files partitioned by observation_date."""
    writer = (
        clean_stream(bronze, delay, bounded_state=bounded_state)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("observation_date")
        .option("path", silver_path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def await_late_rows(query: StreamingQuery) -> int:
    """Wait for ``query`` to end; returns the rows its stateful operator dropped behind the watermark.

    Spark keeps only the latest progress reports, so they are gathered while the query runs.
    """
    late: dict[int, int] = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(1)
        for report in query.recentProgress:
            dropped = sum(state.numRowsDroppedByWatermark for state in report.stateOperators)
            late[report.batchId] = max(dropped, late.get(report.batchId, 0))
    return sum(late.values())
