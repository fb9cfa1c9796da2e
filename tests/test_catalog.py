"""The location catalog must exist and hold at least one location."""

import pytest

from stratus.schemas import LOCATION
from stratus.sources.tables import EmptyCatalogError, load_locations


def test_missing_catalog_fails(spark, tmp_path):
    with pytest.raises(EmptyCatalogError):
        load_locations(spark, str(tmp_path / "no-such-catalog.parquet"))


def test_empty_catalog_fails(spark, tmp_path):
    path = str(tmp_path / "empty")
    spark.createDataFrame([], LOCATION).write.parquet(path)
    with pytest.raises(EmptyCatalogError):
        load_locations(spark, path)


def test_catalog_values_unchanged(spark, tmp_path):
    path = str(tmp_path / "one")
    rows = [("sao_paulo", "  São Paulo ", -23.5505, -46.6333)]  # made-up untidy display name, kept as stored
    spark.createDataFrame(rows, LOCATION).write.parquet(path)
    assert [tuple(r) for r in load_locations(spark, path).collect()] == rows
