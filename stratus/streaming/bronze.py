"""Bronze landing: every topic record appended unchanged to Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.operators.parse import bronze_envelope


def bronze_stream_query(
    messages: DataFrame,
    bronze_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    partition_by_landing_date: bool = False,
) -> StreamingQuery:
    """Start the landing stream.  Stateless and append-only; the checkpoint holds consumed offsets.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default is a
    micro-batch every 30 seconds.  ``{"availableNow": True}`` lands what is
    there and stops.  With ``partition_by_landing_date`` files go to
    ``landing_date=YYYY-MM-DD`` folders, so jobs reading one period of Bronze
    prune the rest and no single folder grows without bound.
    """
    rows = bronze_envelope(messages)
    writer = rows.withColumn("landing_date", F.to_date("ingested_at")) if partition_by_landing_date else rows
    writer = (
        writer
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
    )
    if partition_by_landing_date:
        writer = writer.partitionBy("landing_date")
    if name:
        writer = writer.queryName(name)
    return writer.start()
