"""Replayed polls and requests, and compaction, against plain Python over the stored tables."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from stratus.plans.compaction import silver_compaction
from stratus.schemas import SILVER
from stratus.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def _parsed(body):
    try:
        return json.loads(body or "")
    except ValueError:
        return None


def test_compaction_keeps_rows_and_backfill_files(spark, root):
    before = read_table(spark, root, "silver_weather")
    after = silver_compaction(spark, root)
    columns = SILVER.fieldNames()
    assert after.count() == before.count() and after.select(columns).exceptAll(before.select(columns)).isEmpty()
    files = defaultdict(set)
    for r in after.select("observation_date", "source_file").distinct().collect():
        day, name = r.source_file.split("/")
        assert day == f"observation_date={r.observation_date}"
        files[r.observation_date, name.startswith("backfill-")].add(name)
    assert all(len(names) == 1 for (_, backfilled), names in files.items() if not backfilled)
    kept = {r.source_file for r in before.collect() if "/backfill-" in r.source_file}
    assert kept == {r.source_file for r in after.collect() if "/backfill-" in r.source_file}
