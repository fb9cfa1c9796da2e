"""Bronze-derived jobs against a plain-Python reading of the same Bronze table."""

import ast
import datetime as dt
import hashlib
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from stratus.plans import ingest, silver

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$")
MEASURES = ["temperature_c", "relative_humidity_pct", "precipitation_mm", "wind_speed_kmh", "weather_code"]


def _obj(text):
    if text is None or text == "":
        return None
    try:
        value = json.loads(text)
    except ValueError:
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError):
            return None
    return value if isinstance(value, dict) else None


def _ts(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _str(v):
    return v if isinstance(v, str) else None


def _records(folder):
    table = pq.read_table(f"{folder}/bronze_weather.parquet").to_pylist()
    first = {}
    for r in table:
        key = (r["kafka_topic"], r["kafka_partition"], r["kafka_offset"])
        order = (r["ingested_at"], r["raw_payload"] is None, r["raw_payload"] or "")
        if key not in first or order < first[key][0]:
            first[key] = (order, r)
    first = {k: v[1] for k, v in first.items()}
    out = {}
    for key, r in first.items():
        o = _obj(r["raw_payload"])
        p = {"parsed": o is not None, "raw": r, "observed_text": None}
        o = o or {}
        p["event_id"], p["city"] = _str(o.get("event_id")), _str(o.get("city"))
        p["observed_text"] = _str(o.get("observed_at"))
        p["observed_at"], p["collected_at"] = _ts(o.get("observed_at")), _ts(o.get("collected_at"))
        for m in MEASURES:
            p[m] = _num(o.get(m))
        out[key] = p
    return out


def _naive(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v is not None and v.tzinfo else v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_parse_matches(spark, folder):
    expected = _records(folder)
    got = {(r.kafka_topic, r.kafka_partition, r.kafka_offset): r for r in ingest.parse_bronze_payload(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, e in expected.items():
        g = got[key]
        assert (g.parsed, g.event_id, g.city) == (e["parsed"], e["event_id"], e["city"]), key
        assert (_naive(g.observed_at), _naive(g.collected_at)) == (e["observed_at"], e["collected_at"]), key
        assert [getattr(g, m) for m in MEASURES] == [e[m] for m in MEASURES], key


def _candidates(expected):
    return [e for e in expected.values() if e["event_id"] is not None and e["city"] is not None and e["observed_at"] is not None]


def test_rebuild_and_duplicates_match(spark, folder):
    cands = _candidates(_records(folder))
    best = {}
    for e in cands:
        r = e["raw"]
        order = (e["collected_at"] is None, e["collected_at"] or dt.datetime.min, r["kafka_partition"], r["kafka_offset"])
        if e["event_id"] not in best or order < best[e["event_id"]][0]:
            best[e["event_id"]] = (order, e)
    got = {r.event_id: r for r in silver.silver_rebuild_batch(spark, folder).collect()}
    assert set(got) == set(best)
    for eid, (_, e) in best.items():
        assert (_naive(got[eid].collected_at), got[eid].temperature_c) == (e["collected_at"], e["temperature_c"])

    per_day = defaultdict(list)
    for e in cands:
        per_day[(e["city"], e["observed_at"].date())].append(e["event_id"])
    summary = {(r.city, r.observation_date): (r.messages, r.distinct_events) for r in ingest.duplicate_poll_summary(spark, folder).collect()}
    assert summary == {k: (len(v), len(set(v))) for k, v in per_day.items()}


def test_late_arrivals_match(spark, folder):
    cands = _candidates(_records(folder))
    late = set()
    for e in cands:
        ts = e["raw"]["kafka_timestamp"]
        earlier = [c["observed_at"] for c in cands if c["raw"]["kafka_timestamp"] < ts]
        if earlier and e["observed_at"] <= max(earlier) - dt.timedelta(minutes=30):
            late.add((e["raw"]["kafka_partition"], e["raw"]["kafka_offset"]))
    got = {(r.kafka_partition, r.kafka_offset) for r in ingest.late_arrival_report(spark, folder).collect()}
    assert got == late


def test_catalog_and_approximations(spark, folder):
    cands = _candidates(_records(folder))
    names = {r["name"] for r in pq.read_table(f"{folder}/locations.parquet").to_pylist()}
    counts = Counter(e["city"] for e in cands)
    expected = {c: ("unknown", n) for c, n in counts.items() if c not in names}
    expected.update({n: ("silent", 0) for n in names if n not in counts})
    got = {r.city: (r.status, r.messages) for r in ingest.unknown_and_silent_locations(spark, folder).collect()}
    assert got == expected

    per_day = defaultdict(set)
    for e in cands:
        per_day[e["observed_at"].date()].add(e["event_id"])
    for r in ingest.distinct_events_per_day_approx(spark, folder).collect():
        exact = len(per_day[r.observation_date])
        assert abs(r.approx_events - exact) <= 0.05 * exact


def test_rejects_ids_and_latency_match(spark, folder):
    expected = _records(folder)
    reasons = {}
    for key, e in expected.items():
        if not e["parsed"]:
            reasons[key] = "not_json"
        elif e["event_id"] is None:
            reasons[key] = "missing_event_id"
        elif e["city"] is None:
            reasons[key] = "missing_city"
        elif e["observed_at"] is None:
            reasons[key] = "bad_observed_at"
    got = {(r.kafka_topic, r.kafka_partition, r.kafka_offset): r.reason for r in ingest.bronze_rejects(spark, folder).collect()}
    assert got == reasons

    mismatched = {
        (k[1], k[2])
        for k, e in expected.items()
        if e["event_id"] is not None and e["city"] is not None and e["observed_text"] is not None
        and e["event_id"] != hashlib.sha256(f"{e['city']}|{e['observed_text']}".encode()).hexdigest()
    }
    assert {(r.kafka_partition, r.kafka_offset) for r in ingest.event_id_check(spark, folder).collect()} == mismatched

    lags = defaultdict(list)
    for e in _candidates(expected):
        if e["collected_at"] is not None:
            r = e["raw"]
            broker = (_naive(r["kafka_timestamp"]) - e["collected_at"]).total_seconds()
            landing = (_naive(r["ingested_at"]) - _naive(r["kafka_timestamp"])).total_seconds()
            lags[e["city"]].append((broker, landing))
    got = {r.city: r for r in ingest.ingest_latency_by_city(spark, folder).collect()}
    assert set(got) == set(lags)
    for city, values in lags.items():
        g = got[city]
        assert g.row_count == len(values)
        assert g.max_broker_lag_s == pytest.approx(max(v[0] for v in values), abs=1e-6)
        assert g.avg_landing_lag_s == pytest.approx(sum(v[1] for v in values) / len(values), abs=1e-6)


def test_watermark_replay_matches(spark, folder):
    cands = _candidates(_records(folder))
    batch_of = lambda e: int(_naive(e["raw"]["ingested_at"]).replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) // 30_000_000
    top = defaultdict(lambda: None)
    for e in cands:
        b = batch_of(e)
        top[b] = e["observed_at"] if top[b] is None else max(top[b], e["observed_at"])
    batches = sorted(top)
    running, before = None, {}
    for b in batches:
        before[b] = running
        running = top[b] if running is None else max(running, top[b])
    dropped = Counter()
    for e in cands:
        mark = before[batch_of(e)]
        if mark is not None and e["observed_at"] <= mark - dt.timedelta(minutes=30):
            dropped[e["city"]] += 1
    got = {r.city: r.dropped_rows for r in ingest.watermark_dropped_rows(spark, folder).collect()}
    assert {c: n for c, n in got.items() if n} == dict(dropped)


def test_streamed_silver_and_hourly_cities(spark, folder):
    from stratus.plans import streams

    cands = _candidates(_records(folder))
    ids = {r.event_id for r in streams.silver_stream_clean(spark, folder).collect()}
    assert ids == {e["event_id"] for e in cands}
    per_hour = defaultdict(set)
    for e in cands:
        per_hour[e["observed_at"].replace(minute=0, second=0, microsecond=0)].add(e["city"])
    for r in ingest.reporting_cities_per_hour_approx(spark, folder).collect():
        exact = len(per_hour[_naive(r.hour_start)])
        assert abs(r.approx_cities - exact) <= 0.05 * exact
