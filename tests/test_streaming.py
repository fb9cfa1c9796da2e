"""The Silver stream's watermark, dedup and restart behaviour, one micro-batch at a time."""

import datetime as dt
import json

from stratus.plans.silver import read_silver
from stratus.schemas import BRONZE
from stratus.session import scratch_path
from stratus.streaming.silver import await_late_rows, silver_stream_query
from stratus.streaming.sources import table_stream


def _payload(event_id, hh, mm):
    return json.dumps({"event_id": event_id, "city": "c", "observed_at": f"2026-02-01T{hh:02d}:{mm:02d}"})


def test_watermark_and_dedup_across_batches(spark):
    source = scratch_path(spark, "bronze-in")
    silver = scratch_path(spark, "silver-out")
    checkpoint = scratch_path(spark, "silver-cp")
    batches = [
        [("a", 12, 0), ("a", 12, 0)],
        [("b", 13, 0)],
        [("late", 12, 10), ("edge", 12, 30), ("ok", 12, 31), ("a", 12, 0)],
        [("c", 16, 0)],
    ]
    expected_new = [{"a"}, {"b"}, {"ok"}, {"c"}]
    dropped = []
    offset = 0
    seen = set()
    for i, batch in enumerate(batches):
        rows = []
        for eid, hh, mm in batch:
            rows.append(("c", _payload(eid, hh, mm), "t", 0, offset, dt.datetime(2026, 2, 1, 20), dt.datetime(2026, 2, 1, 20)))
            offset += 1
        spark.createDataFrame(rows, BRONZE).coalesce(1).write.parquet(f"{source}/batch={i}")
        query = silver_stream_query(table_stream(spark, source, BRONZE), silver, checkpoint, {"availableNow": True})
        dropped.append(await_late_rows(query))
        ids = {r.event_id for r in read_silver(spark, silver).collect()}
        assert ids - seen == expected_new[i]
        seen = ids
    assert dropped[2] == 3
    # A restart with nothing new writes nothing.
    query = silver_stream_query(table_stream(spark, source, BRONZE), silver, checkpoint, {"availableNow": True})
    query.awaitTermination()
    assert read_silver(spark, silver).count() == 4


def _state_rows(query):
    last = query.lastProgress
    ops = last["stateOperators"] if isinstance(last, dict) else last.stateOperators
    return sum((op["numRowsTotal"] if isinstance(op, dict) else op.numRowsTotal) for op in ops)


def test_dedup_state_exact_versus_bounded(spark):
    batches = [[("a", 12, 0), ("a", 12, 0)], [("b", 13, 0)], [("ok", 12, 31)], [("c", 16, 0)], [("d", 16, 1)]]
    sizes = {}
    for bounded in (False, True):
        source = scratch_path(spark, "bronze-in")
        silver = scratch_path(spark, "silver-out")
        checkpoint = scratch_path(spark, "silver-cp")
        sizes[bounded] = []
        offset = 0
        for i, batch in enumerate(batches):
            rows = []
            for eid, hh, mm in batch:
                rows.append(("c", _payload(eid, hh, mm), "t", 0, offset, dt.datetime(2026, 2, 1, 20), dt.datetime(2026, 2, 1, 20)))
                offset += 1
            spark.createDataFrame(rows, BRONZE).coalesce(1).write.parquet(f"{source}/batch={i}")
            query = silver_stream_query(
                table_stream(spark, source, BRONZE), silver, checkpoint, {"availableNow": True}, bounded_state=bounded
            )
            query.awaitTermination()
            sizes[bounded].append(_state_rows(query))
        assert {r.event_id for r in read_silver(spark, silver).collect()} == {"a", "b", "ok", "c", "d"}
    # Exact dedup remembers every id; bounded state forgets ids the watermark has passed.
    assert sizes[False] == [1, 2, 3, 4, 5]
    assert sizes[True][-1] < sizes[False][-1]


def test_bronze_landing_by_date(spark, data_dir):
    from stratus.streaming.bronze import bronze_stream_query
    from stratus.streaming.sources import message_stream

    bronze = scratch_path(spark, "bronze")
    query = bronze_stream_query(
        message_stream(spark, path=f"{data_dir}/sf0.001/topic_messages.parquet"),
        bronze,
        scratch_path(spark, "bronze-cp"),
        {"availableNow": True},
        partition_by_landing_date=True,
    )
    query.awaitTermination()
    landed = spark.read.parquet(bronze)
    assert "landing_date" in landed.columns
    assert landed.count() == spark.read.parquet(f"{data_dir}/sf0.001/topic_messages.parquet").count()
    assert table_stream(spark, bronze, BRONZE).isStreaming
