"""Location catalog hygiene."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Ship this module's helpers with the UDF itself, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _canonical(text: str) -> str:
    return " ".join(unicodedata.normalize("NFC", text).split())


def _issue(text: str) -> str | None:
    if unicodedata.normalize("NFC", text) != text:
        return "not_nfc"
    if text.strip() != text:
        return "outer_space"
    if " ".join(text.split()) != text:
        return "inner_space"
    return None


@F.pandas_udf(StructType([StructField("canonical", StringType()), StructField("issue", StringType())]))
def _display_name_check(names: pd.Series) -> pd.DataFrame:
    # Unicode normalization has no Spark SQL function; this small helper runs
    # on Arrow batches inside each task.
    canonical = names.map(lambda s: None if s is None else _canonical(s))
    issue = names.map(lambda s: "missing" if s is None else _issue(s))
    return pd.DataFrame({"canonical": canonical, "issue": issue})


def display_name_issues(locations: DataFrame) -> DataFrame:
    """Catalog rows whose display name is NULL or not already NFC, trimmed and single-spaced."""
    checked = locations.select("name", "display_name", _display_name_check(F.col("display_name")).alias("_c"))
    return checked.filter(F.col("_c.issue").isNotNull()).select(
        "name", "display_name", F.col("_c.canonical").alias("canonical"), F.col("_c.issue").alias("issue")
    )
