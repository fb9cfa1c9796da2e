"""The command-line entry lists and runs jobs."""

import pytest

from stratus.__main__ import jobs, main
from stratus.operators.quality import QualityGateError
from stratus.plans.gold_store import GoldTable
from stratus.plans.silver import write_silver
from stratus.sources.tables import read_table


def test_run_writes_the_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "wind")
    assert main(["run", "daily_wind", "--root", f"{data_dir}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_refreshes_update_one_gold_table(spark, data_dir, tmp_path):
    rows = read_table(spark, f"{data_dir}/sf0.001", "silver_weather").drop("source_file").where("city IS NOT NULL")
    silver, gold = str(tmp_path / "silver"), str(tmp_path / "gold")
    write_silver(rows.where("observed_at < '2026-01-10'"), silver)
    assert main(["refresh-gold", "--silver", silver, "--gold", gold]) == 0
    before = GoldTable(spark, gold).read().count()
    write_silver(rows.where("observed_at >= '2026-01-10'"), silver, mode="append")
    assert main(["refresh-gold", "--silver", silver, "--gold", gold]) == 0
    hours = rows.selectExpr("city", "date_trunc('HOUR', observed_at)").distinct().count()
    assert 0 < before < GoldTable(spark, gold).read().count() == hours
    write_silver(rows.limit(1).selectExpr("* EXCEPT (event_id)", "CAST(NULL AS STRING) AS event_id"), silver, mode="append")
    with pytest.raises(QualityGateError):
        main(["refresh-gold", "--silver", silver, "--gold", gold, "--gated"])


def test_lasting_tables_from_the_command_line(spark, data_dir, tmp_path, monkeypatch):
    from stratus import __main__ as cli
    from stratus.plans.trends import trend_rows, trend_table

    rows = read_table(spark, f"{data_dir}/sf0.001", "silver_weather").drop("source_file")
    rows = rows.where("city IS NOT NULL AND event_id IS NOT NULL AND coalesce(temperature_c, 0) BETWEEN -100 AND 70")
    silver, gold, trends, read = (str(tmp_path / name) for name in ("silver", "gold", "trends", "read"))
    write_silver(rows.where("observed_at < '2026-01-10'"), silver)
    assert main(["check-silver", "--silver", silver]) == 0
    refresh = ["refresh-gold", "--silver", silver, "--gold", gold, "--checkpoint", read]
    assert main(refresh) == 0
    first = GoldTable(spark, gold).read().count()
    write_silver(rows.where("observed_at >= '2026-01-10'"), silver, mode="append")
    assert main(refresh) == 0
    assert GoldTable(spark, gold).read().count() > first > 0
    assert main(["undo-gold", "--gold", gold]) == 0
    assert GoldTable(spark, gold).read().count() == first
    assert main(["follow-gold", "--gold", gold, "--trends", trends]) == 0
    assert trend_rows(trend_table(spark, trends)).where("grain = 'day'").selectExpr("sum(hours)").first()[0] == first
    published = []
    monkeypatch.setattr(cli, "publish_gold", lambda frame, *rest: published.append((frame.count(), rest[:2], rest[2]())))
    # The JDBC address is made up; a file in memory stands for the database's own connection.
    assert main(["publish-gold", "--gold", gold, "--jdbc", "jdbc:x", "--table", "t", "--driver", "sqlite3", "--dsn", ":memory:"]) == 0
    assert published[0][:2] == (first, ("jdbc:x", "t"))
