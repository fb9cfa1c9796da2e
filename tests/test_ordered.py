"""The distributed prefix maximum against a brute-force scan."""

import datetime as dt
import random

from stratus.operators.ordered import prior_running_max


def test_prior_running_max_matches_scan(spark):
    random.seed(7)
    base = dt.datetime(2026, 2, 1)
    rows = []
    for i in range(400):
        ts = base + dt.timedelta(seconds=random.randint(0, 200))  # many repeated order values
        rows.append((i, ts, base + dt.timedelta(minutes=random.randint(0, 1000))))
    df = spark.createDataFrame(rows, "id int, ts timestamp, v timestamp")
    got = {r.id: r.m for r in prior_running_max(df, "ts", "v", "m", buckets=7).collect()}
    for i, ts, _ in rows:
        earlier = [v for _, t, v in rows if t < ts]
        assert got[i] == (max(earlier) if earlier else None)
