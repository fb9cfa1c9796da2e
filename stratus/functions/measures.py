"""Measure helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Physically plausible air temperature range in degrees Celsius; both bounds are valid.
TEMPERATURE_MIN_C = -100.0
TEMPERATURE_MAX_C = 70.0


def out_of_range(temperature: Column, low: float = TEMPERATURE_MIN_C, high: float = TEMPERATURE_MAX_C) -> Column:
    """True when the value is below ``low``, above ``high`` or NaN; NULL is never flagged."""
    return F.coalesce(~temperature.between(low, high) | F.isnan(temperature), F.lit(False))


def null_to_zero(value: Column) -> Column:
    """Missing precipitation counts as none."""
    return F.coalesce(value, F.lit(0.0))


def safe_element(values: Column, position: Column) -> Column:
    """Zero-based element of an array; NULL for a NULL array or a position past its end."""
    return F.get(values, position)


#: Sums are taken in whole units of this size for values below the limit.
_UNITS = 1e9
_LIMIT = 1e4


def sum_parts(value: Column, name: str) -> list[Column]:
    """Aggregates ``name_units`` and ``name_rest`` that ``total`` turns into the sum of ``value``.

    Weather measures are summed as whole billionths, so that no order of adding
    changes the result.  NaN, infinities and values of 10,000 or more, which no
    measure reaches, are summed apart.
    """
    usual = F.abs(value) < _LIMIT  # not true for NaN
    return [
        F.sum(F.when(usual, F.round(value * _UNITS).cast("long"))).alias(f"{name}_units"),
        F.sum(F.when(~usual, value)).alias(f"{name}_rest"),
    ]


def total(name: str) -> Column:
    """The sum whose parts are ``name_units`` and ``name_rest``; NULL if nothing was summed."""
    units = F.col(f"{name}_units") / F.lit(_UNITS)
    return F.coalesce(units + F.col(f"{name}_rest"), units, F.col(f"{name}_rest"))
