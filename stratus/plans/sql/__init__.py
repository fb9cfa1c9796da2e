"""DuckDB SQL stating what several reports return, over views named like the tables.

Each file is named for what it computes.  They serve as independent
reference implementations in tests; the jobs themselves run on Spark.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` from this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
