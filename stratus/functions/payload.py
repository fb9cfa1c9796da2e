"""Strict reading of JSON objects: a field counts only if it has the type asked for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Append ``columns``, each computed once per row however often it is used later.

    A generator pins them.  Otherwise each later use would get a copy of the
    whole expression, and the generated code would soon be too long for the JVM
    to compile.
    """
    return rows.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


def with_object(rows: DataFrame, raw: Column, fields: str, name: str) -> DataFrame:
    """Append ``name``: the ``fields`` of the JSON object in ``raw``, NULL unless ``raw`` is exactly one object.

    ``fields`` is a struct type whose leaves are variants, to be read with
    ``text`` and ``number``.  Single quotes are allowed and other fields ignored.

    The JSON is parsed once per row.
    """
    # In an array that ends with a null, anything beside the object is an error or one more element.
    parsed = F.from_json(F.concat(F.lit("["), raw, F.lit(",null]")), f"array<{fields}>", {"allowSingleQuotes": "true"})
    once = computed_once(rows, **{name: parsed})
    values = F.col(name)
    alone = (F.size(values) == 2) & F.get(values, F.lit(1)).isNull()
    return once.withColumn(name, F.when(alone, F.get(values, F.lit(0))))


def text(value: Column) -> Column:
    """The variant ``value`` if it is text, else NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def number(value: Column) -> Column:
    """The variant ``value`` as a double if it is a number, else NULL."""
    kind = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(kind.isin("BIGINT", "DOUBLE", "DECIMAL"), F.try_variant_get(value, "$", "double"))
