"""Reports that SQL can state exactly, checked against DuckDB over the same tables."""

import pytest

from stratus.plans import  silver
from stratus.plans.sql import reference_sql
from tests.compare import assert_same_rows, duckdb_rows


def test_anomalies_with_constant_city(spark):
    import datetime as dt

    from stratus.operators.monitoring import temperature_anomalies
    from stratus.schemas import GOLD

    t = dt.datetime(2026, 1, 1)
    rows = [("flat", None, t + dt.timedelta(hours=h), 5.0, None, None, None, None, None, None, 1, t) for h in range(4)]
    rows += [("one", None, t, 1.0, None, None, None, None, None, None, 1, t)]
    assert temperature_anomalies(spark.createDataFrame(rows, GOLD)).count() == 0


def test_trend_grains(spark, data_dir):
    import pytest as _pytest

    from stratus.plans.reports import weather_trend_by_period

    root = f"{data_dir}/sf0.01"
    for grain, sql_grain in (("day", "day"), ("week", "week")):
        sql = reference_sql("monthly_trend").replace("'month'", f"'{sql_grain}'")
        cols, expected = duckdb_rows(root, sql)
        df = weather_trend_by_period(spark, root, grain)
        assert df.columns == cols
        assert_same_rows(df.collect(), expected)
    with _pytest.raises(ValueError):
        weather_trend_by_period(spark, root, "fortnight")
