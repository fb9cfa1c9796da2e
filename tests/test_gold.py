"""Hourly rollup, Gold upsert and reports on hand-built rows."""

import datetime as dt
import math

import pytest

from stratus.operators.gold_reports import missing_hours_by_city, precipitation_spells, temperature_moving_average
from stratus.operators.quality import QualityGateError, enforce, quality_gate, quality_profile
from stratus.operators.upsert import ConstraintError
from stratus.plans.gold_store import GoldTable
from stratus.schemas import GOLD, SILVER
from stratus.session import scratch_path

D = dt.datetime(2026, 9, 13)


def _silver(spark, rows):
    full = []
    for city, hh, mm, temp, hum, prec, wind in rows:
        ts = D.replace(hour=hh, minute=mm)
        full.append(
            (f"{city}{hh}{mm}", city, city.title(), 0.0, 0.0, ts, ts, temp, hum, None, prec, None, None, None, None, wind, None, ts.date())
        )
    return spark.createDataFrame(full, SILVER)


def _gold_rows(spark, keys, value, when):
    return spark.createDataFrame(
        [(c, None, D.replace(hour=h), value, value, value, value, value, value, value, 1, when) for c, h in keys], GOLD
    )


def test_upsert_inserts_replaces_and_keeps(spark):
    old = dt.datetime(2026, 1, 1)
    gold = GoldTable(spark, scratch_path(spark, "gold-test")).create(_gold_rows(spark, [("a", 1), ("a", 2)], 1.0, old))
    gold.upsert(_gold_rows(spark, [("a", 2), ("a", 3)], 2.0, dt.datetime(2026, 2, 1)))
    got = {r.hour_start.hour: (r.avg_temperature_c, r.updated_at) for r in gold.read().collect()}
    assert got[1] == (1.0, old) and got[2][0] == 2.0 and got[3][0] == 2.0 and len(got) == 3
    # Replaying the same upsert changes nothing but the run time.
    gold.upsert(_gold_rows(spark, [("a", 2), ("a", 3)], 2.0, dt.datetime(2026, 3, 1)))
    assert {r.hour_start.hour: r.avg_temperature_c for r in gold.read().collect()} == {1: 1.0, 2: 2.0, 3: 2.0}


def test_upsert_rejects_bad_keys(spark):
    gold = GoldTable(spark, scratch_path(spark, "gold-test")).create(_gold_rows(spark, [("a", 1)], 1.0, D))
    with pytest.raises(ConstraintError):
        gold.upsert(_gold_rows(spark, [("b", 1), ("b", 1)], 1.0, D))
    with pytest.raises(ConstraintError):
        gold.upsert(_gold_rows(spark, [(None, 1)], 1.0, D))
    assert gold.read().count() == 1


def test_quality_gate_rules(spark):
    empty = _silver(spark, []).limit(0)
    with pytest.raises(QualityGateError) as err:
        enforce(quality_gate(quality_profile(empty)))
    assert err.value.rule == "table_not_empty"
    ok = _silver(spark, [("a", 1, 0, -100.0, None, None, None), ("a", 1, 5, 70.0, None, None, None), ("a", 1, 9, None, None, None, None)])
    assert enforce(quality_gate(quality_profile(ok)))["passed"]
    for bad in (-100.25, 70.25, float("nan")):
        df = _silver(spark, [("a", 1, 0, bad, None, None, None)])
        with pytest.raises(QualityGateError) as err:
            enforce(quality_gate(quality_profile(df)))
        assert err.value.rule == "no_invalid_temperature"


def test_gaps_spells_and_moving_average(spark):
    hours = [0, 1, 2, 5, 6, 9, 30]
    gold = spark.createDataFrame(
        [("a", None, D + dt.timedelta(hours=h), float(h), None, None, None, 1.0 if h < 9 else 0.0, None, None, 1, D) for h in hours],
        GOLD,
    )
    m = missing_hours_by_city(gold).first()
    assert (m.present_hours, m.missing_hours, m.longest_gap_hours) == (7, 31 - 7, 20)
    assert m.gap_start == D + dt.timedelta(hours=10)
    spells = sorted((r.spell_start.hour, r.hours, r.total_precipitation_mm) for r in precipitation_spells(gold).collect())
    assert spells == [(0, 3, 3.0), (5, 2, 2.0)]
    ma = {r.hour_start: (r.mean_24h_temperature_c, r.window_hours) for r in temperature_moving_average(gold).collect()}
    assert ma[D + dt.timedelta(hours=9)] == (sum([0, 1, 2, 5, 6, 9]) / 6, 6)
    assert ma[D + dt.timedelta(hours=30)] == ((9 + 30) / 2, 2)
