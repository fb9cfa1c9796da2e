"""End-to-end jobs against plain readings of their inputs or against their parts."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from stratus.operators.upsert import upsert
from stratus.plans import streams
from stratus.sources.tables import read_table
from tests.test_bronze_bruteforce import _obj, _ts


def _naive(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v


def _without(df, drop):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(_naive(v) for v in r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_bronze_landing_keeps_every_record(spark, root):
    topic = pq.read_table(f"{root}/topic_messages.parquet").to_pylist()
    expected = [
        (
            (m["key"].decode() if m["key"] is not None else None),
            (m["value"].decode() if m["value"] is not None else None),
            m["topic"],
            m["partition"],
            m["offset"],
            _naive(m["timestamp"]),
        )
        for m in topic
    ]
    got = _without(streams.bronze_ingest(spark, root), ["ingested_at"])
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_topic_to_silver_ids(spark, root):
    ids = set()
    for m in pq.read_table(f"{root}/topic_messages.parquet").to_pylist():
        o = _obj(m["value"].decode()) if m["value"] is not None else None
        if o and isinstance(o.get("event_id"), str) and isinstance(o.get("city"), str) and _ts(o.get("observed_at")):
            ids.add(o["event_id"])
    assert {r.event_id for r in streams.topic_to_silver_stream(spark, root).collect()} == ids
