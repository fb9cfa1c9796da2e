"""Files that tasks write and read themselves, in storage that all executors share."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame

from stratus.session import scratch_path


def shared_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI; local files are memory-mapped."""
    if re.match(r"(file:)?/", uri):
        return fs.LocalFileSystem(use_mmap=True), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared scratch area and read it back.

    Like a checkpoint, but the planner then knows the table's size, and so
    broadcasts it in joins only if it is small.  Most of what is stored is text,
    which Zstandard makes a fifth smaller than Parquet's usual compression.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
