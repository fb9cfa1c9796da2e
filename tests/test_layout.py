"""Writers touch only the partitions they replace."""

import datetime as dt
import glob
import os
from stratus.plans.gold_store import GoldTable
from stratus.schemas import GOLD
from stratus.session import scratch_path


def _files(path):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def _gold(spark, day, hour, value):
    t = dt.datetime(2026, 1, day, hour)
    return spark.createDataFrame([("a", None, t, value, value, value, value, value, value, value, 1, t)], GOLD)


def test_gold_upsert_leaves_other_dates_alone(spark):
    path = scratch_path(spark, "gold-layout")
    gold = GoldTable(spark, path).create(_gold(spark, 1, 0, 1.0).union(_gold(spark, 2, 0, 1.0)))
    before = _files(path)
    gold.upsert(_gold(spark, 2, 5, 2.0))
    after = _files(path)
    assert after.items() >= before.items() and all("hour_date=2026-01-02" in p for p in after.keys() - before.keys())
    assert gold.read().count() == 3
