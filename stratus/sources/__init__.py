"""Readers for the lake's tables, the observation topic and the weather API."""

from stratus.sources.tables import load_locations, read_table, table_path

__all__ = ["load_locations", "read_table", "table_path"]
