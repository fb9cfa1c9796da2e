"""Silver reports whose result is open or approximate, against plain-Python readings."""

import datetime as dt
import math
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from stratus.plans import current, silver


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _silver(folder):
    return pq.read_table(f"{folder}/silver_weather.parquet").to_pylist()


def _naive(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v is not None and v.tzinfo else v


def test_quantiles_within_one_percent_of_rank(spark, folder):
    values = defaultdict(list)
    for r in _silver(folder):
        t = r["temperature_c"]
        if r["city"] is not None and t is not None and not math.isnan(t):
            values[r["city"]].append(t)
    got = {r.city: r for r in silver.temperature_quantiles_by_city(spark, folder).collect()}
    assert set(got) == set(values)
    for city, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[city].value_count == n
        for q, col in ((0.1, "p10_temperature_c"), (0.5, "p50_temperature_c"), (0.9, "p90_temperature_c")):
            v = getattr(got[city], col)
            ranks = [i for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= max(0.01 * n, 1)


def test_latest_observation(spark, folder):
    best = {}
    for r in _silver(folder):
        if r["city"] is None:
            continue
        key = (r["observed_at"], r["collected_at"] is not None, r["collected_at"] or dt.datetime.min.replace(tzinfo=dt.timezone.utc))
        if r["city"] not in best or key > best[r["city"]][0]:
            best[r["city"]] = (key, r)
    got = {r.city: r for r in silver.latest_observation_by_city(spark, folder).collect()}
    assert set(got) == set(best)
    for city, (_, r) in best.items():
        assert _naive(got[city].observed_at) == _naive(r["observed_at"])
        assert _naive(got[city].collected_at) == _naive(r["collected_at"])


def test_dedup_across_writers(spark, folder):
    copies = defaultdict(int)
    for r in _silver(folder):
        if r["event_id"] is not None:
            copies[r["event_id"]] += 1
    got = {r.event_id: r.copies for r in silver.silver_dedup_across_writers(spark, folder).collect()}
    assert got == dict(copies)


def test_display_name_issues(spark, folder):
    expected = {}
    for r in pq.read_table(f"{folder}/locations.parquet").to_pylist():
        name = r["display_name"]
        if name is None:
            expected[r["name"]] = (None, "missing")
            continue
        canonical = " ".join(unicodedata.normalize("NFC", name).split())
        if canonical == name:
            continue
        if unicodedata.normalize("NFC", name) != name:
            issue = "not_nfc"
        elif name.strip() != name:
            issue = "outer_space"
        else:
            issue = "inner_space"
        expected[r["name"]] = (canonical, issue)
    got = {r.name: (r.canonical, r.issue) for r in current.catalog_display_name_issues(spark, folder).collect()}
    assert got == expected
