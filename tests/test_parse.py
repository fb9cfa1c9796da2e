"""Payload parsing, key checks, rejects and the deterministic Silver rebuild on hand-built rows."""

import datetime as dt
import hashlib
import json
from stratus.operators.parse import bronze_rejects, observation_candidates, parse_payload
from stratus.plans.silver import read_silver, rebuild_silver, recover_late
from stratus.schemas import BRONZE

T0 = dt.datetime(2026, 2, 1, 12, 0)


def _event(city="sao_paulo", observed="2026-02-01T12:00", collected="2026-02-01T12:01:00.000001+00:00", **extra):
    body = {
        "event_id": hashlib.sha256(f"{city}|{observed}".encode()).hexdigest(),
        "city": city,
        "display_name": "Sao Paulo",
        "latitude": -23.5,
        "longitude": -46.6,
        "observed_at": observed,
        "collected_at": collected,
        "temperature_c": 21.5,
    }
    body.update(extra)
    return json.dumps(body)


def _bronze(spark, payloads):
    rows = [
        ("k", p, "topic", 0, offset, T0 + dt.timedelta(minutes=offset), T0 + dt.timedelta(minutes=offset, seconds=5))
        for offset, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, BRONZE)


def test_time_formats(spark):
    # Made-up payloads covering each accepted and rejected time shape.
    cases = {
        "2026-02-01T12:00": dt.datetime(2026, 2, 1, 12, 0),
        "2026-02-01T12:00:30": dt.datetime(2026, 2, 1, 12, 0, 30),
        "2026-02-01T12:00:30.5Z": dt.datetime(2026, 2, 1, 12, 0, 30, 500000),
        "2026-02-01T09:00:00-03:00": dt.datetime(2026, 2, 1, 12, 0),
        "2026-02-01T12:00-03:00": None,
        "2026-02-30T25:00": None,
        "2026-02-01 12:00": None,
        "junk": None,
        "": None,
    }
    parsed = parse_payload(_bronze(spark, [_event(observed=k) for k in cases]), keep=["kafka_offset"])
    got = {r.kafka_offset: r.observed_at for r in parsed.collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_lenient_fields_and_objects(spark):
    payloads = [
        _event(temperature_c="21.4", extra_field="x" * 1000),  # text measure -> NULL, row kept
        _event().replace('"', "'"),  # single quotes are accepted
        "[" + _event() + "]",  # an array is not an object
        _event()[:40],  # truncated
        "<html>502 Bad Gateway</html>",
        "",
        None,
        json.dumps({"city": "x"}),
        _event() + " trailing text",
        _event() + "\n",
    ]
    rows = {r.kafka_offset: r for r in parse_payload(_bronze(spark, payloads), keep=["kafka_offset"]).collect()}
    assert rows[0].parsed and rows[0].temperature_c is None and rows[0].city == "sao_paulo"
    assert rows[1].parsed and rows[1].temperature_c == 21.5
    assert [rows[i].parsed for i in range(2, 7)] == [False] * 5
    assert rows[2].event_id is None
    assert rows[7].parsed and rows[7].event_id is None
    assert not rows[8].parsed and rows[8].event_id is None and rows[9].parsed


def test_only_fields_of_the_right_type_count(spark):
    # Made-up payloads with mistyped fields, or with more than one object.
    payloads = [
        _event(event_id=12, city={"name": "x"}, temperature_c="NaN", rain_mm=True, latitude=7),
        _event() + _event(),
        _event() + "," + _event(),
        _event() + "] {}",
        "null",
    ]
    first, *others = parse_payload(_bronze(spark, payloads), keep=["kafka_offset"]).orderBy("kafka_offset").collect()
    assert first.parsed and first.display_name == "Sao Paulo" and first.latitude == 7.0
    assert [first.event_id, first.city, first.temperature_c, first.rain_mm] == [None] * 4
    assert not any(row.parsed or row.city for row in others)


def test_late_observations_are_recovered_once(spark, tmp_path):
    bronze = _bronze(spark, [_event(), _event(observed="2026-02-01T13:00"), _event(observed="2026-02-01T13:00"), "not json"])
    silver = rebuild_silver(bronze.where("kafka_offset = 0"))
    path = str(tmp_path / "recovered")
    late = recover_late(bronze, silver, path)
    assert [row.observed_at.hour for row in late.collect()] == [13]
    assert recover_late(bronze, silver.unionByName(read_silver(spark, path)), path).count() == 0
    assert read_silver(spark, path).count() == 1


def test_rejects_reasons_first_applies(spark):
    payloads = [
        _event(),
        "not json",
        json.dumps({"city": "a", "observed_at": "2026-02-01T12:00"}),
        json.dumps({"event_id": "e", "observed_at": "2026-02-01T12:00"}),
        json.dumps({"event_id": "e", "city": "a", "observed_at": "junk"}),
        json.dumps({"event_id": "", "city": "", "observed_at": "2026-02-01T12:00", "collected_at": None}),
    ]
    bronze = _bronze(spark, payloads)
    twice = bronze.unionByName(bronze.filter("kafka_offset = 1"))  # one record landed twice
    got = {r.kafka_offset: r.reason for r in bronze_rejects(twice).collect()}
    assert got == {1: "not_json", 2: "missing_event_id", 3: "missing_city", 4: "bad_observed_at"}


def test_rebuild_keeps_earliest_copy(spark):
    early = "2026-02-01T12:01:00.000001+00:00"
    late = "2026-02-01T12:05:00+00:00"
    payloads = [
        _event(collected=late, temperature_c=1.0),
        _event(collected=None, temperature_c=2.0),
        _event(collected=early, temperature_c=3.0),
        _event(collected=early, temperature_c=4.0),  # same time, larger offset
        _event(observed="2026-02-01T13:00"),
    ]
    silver = {r.observed_at.hour: r for r in rebuild_silver(_bronze(spark, payloads)).collect()}
    assert len(silver) == 2
    assert silver[12].temperature_c == 3.0
    assert silver[12].observation_date == dt.date(2026, 2, 1)


def test_candidates_count_each_record_once(spark):
    bronze = _bronze(spark, [_event(), _event(observed="2026-02-01T12:15")])
    twice = bronze.unionByName(bronze)
    assert observation_candidates(twice).count() == 2
