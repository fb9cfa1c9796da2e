"""Tables that follow others: stored trends, the Silver quarantine and streamed Gold refreshes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.operators.quality import QualityGateError, enforce, quality_gate, quality_profile
from stratus.plans.gold_store import GoldTable
from stratus.plans.quarantine import guarded_silver, quarantine_and_refresh_gold, quarantine_bad_rows, rows_of
from stratus.plans.silver import read_silver
from stratus.plans.sql import reference_sql
from stratus.plans.trends import follow_gold, trend_rows, trend_table, trend_tables_refresh
from stratus.schemas import GOLD, SILVER_STORED
from stratus.session import scratch_path
from stratus.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_rows


def test_trends_match_sql(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    sql = reference_sql("stored_trends").replace("FROM hourly_weather,", f"FROM ({reference_sql('refreshed_gold')}),")
    columns, expected = duckdb_rows(root, sql)
    found = trend_tables_refresh(spark, root)
    assert found.columns == columns
    assert_same_rows(found.collect(), expected)


def test_trends_follow_only_changes(spark):
    hour = lambda day, value: ("a", None, dt.datetime(2026, *day, 5), *[value] * 7, 1, dt.datetime(2026, 1, 1))
    gold = GoldTable(spark, scratch_path(spark, "gold")).create(
        spark.createDataFrame([hour((1, 1), 9.0), hour((1, 2), 1.0), hour((2, 1), 2.0)], GOLD)
    )
    trends = trend_table(spark, scratch_path(spark, "trends"))
    assert follow_gold(trends, gold) == 3 and follow_gold(trends, gold) == 0
    before = trends.version().runs
    gold.upsert(spark.createDataFrame([hour((1, 1), 0.0)], GOLD))
    assert follow_gold(trends, gold) == 1
    changed = {name for name, run in trends.version().runs.items() if run != before[name]}
    assert changed == {"grain=day/period=2026-01-01", "grain=month/period=2026-01-01", "grain=year/period=2026-01-01"}
    year = trend_rows(trends).where("grain = 'year'").first()
    assert (year.max_temperature_c, year.avg_temperature_c, year.hours) == (2.0, 1.0, 3)
    gold.undo()
    follow_gold(trends, gold)
    assert trend_rows(trends).where("grain = 'year'").first().max_temperature_c == 9.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gold_without_quarantined_rows_matches_sql(spark, data_dir, folder):
    good = "event_id IS NOT NULL AND city IS NOT NULL AND observed_at IS NOT NULL AND NOT coalesce(isnan(temperature_c) OR temperature_c NOT BETWEEN -100 AND 70, false)"
    sql = reference_sql("refreshed_gold").replace("FROM silver_weather", f"FROM silver_weather WHERE {good}")
    columns, expected = duckdb_rows(f"{data_dir}/{folder}", sql)
    found = quarantine_and_refresh_gold(spark, f"{data_dir}/{folder}")
    assert found.columns == columns
    assert_same_rows(found.drop("updated_at").collect(), [row[:-1] for row in expected])


def test_quarantine_moves_rows_once(spark, data_dir):
    stored = read_table(spark, f"{data_dir}/odd", "silver_weather")
    silver = guarded_silver(spark, scratch_path(spark, "silver"))
    silver.change(stored.withColumn("quarantined", F.lit(False)))
    moved = quarantine_bad_rows(silver)
    assert moved > 0 and rows_of(silver, quarantined=True).count() == moved
    assert rows_of(silver).unionByName(rows_of(silver, quarantined=True)).exceptAll(stored.select(*SILVER_STORED.fieldNames())).isEmpty()
    assert rows_of(silver).count() + moved == stored.count()
    assert enforce(quality_gate(quality_profile(rows_of(silver))))["passed"]
    assert quarantine_bad_rows(silver) == 0
    only_bad = guarded_silver(spark, scratch_path(spark, "silver"))
    only_bad.change(stored.withColumns({"quarantined": F.lit(False), "city": F.lit(None).cast("string")}))
    with pytest.raises(QualityGateError):
        quarantine_bad_rows(only_bad)
