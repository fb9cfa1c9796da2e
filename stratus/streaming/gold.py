"""Keeping Gold in step with Silver: a stream of new Silver files says which hours to recompute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.functions.times import hour_bucket
from stratus.operators.upsert import ConstraintError
from stratus.plans.gold import refresh_gold
from stratus.plans.gold_store import GoldTable
from stratus.plans.silver import read_silver
from stratus.schemas import SILVER
from stratus.session import materialize
from stratus.streaming.sources import table_stream

HOUR = ["city", "observation_date", "hour_start"]


def gold_stream_query(
    spark: SparkSession, silver_path: str, gold: GoldTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the stream that refreshes ``gold`` for the Silver files at ``silver_path``.

    The checkpoint remembers which files were read.  Of each batch of new files
    only the hours are kept that their rows fall into; these hours are then
    recomputed from all their Silver rows, read from the dates concerned.  A
    batch that is repeated after a stop so gives the same Gold.  A new row
    without a city stops the stream and leaves Gold as it was.
    """

    def refresh(new: DataFrame, _batch: int) -> None:
        hours = materialize(new.select("city", "observation_date", hour_bucket(F.col("observed_at")).alias("hour_start")).distinct())
        if not hours.where("city IS NULL").isEmpty():
            raise ConstraintError("new Silver rows have a NULL city; Gold is left as stored")
        dates = [row[0] for row in hours.select("observation_date").distinct().collect()]
        silver = read_silver(spark, silver_path).where(F.col("observation_date").isin(dates))
        timed = silver.withColumn("hour_start", hour_bucket(F.col("observed_at")))
        refresh_gold(gold, timed.join(hours, HOUR, "left_semi"))

    writer = table_stream(spark, silver_path, SILVER).writeStream.foreachBatch(refresh)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "15 minutes"})).start()
