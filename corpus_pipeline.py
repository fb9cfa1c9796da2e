"""Turns raw documents into training sequences, one stage after another.

Every stage is ``f(spark, docs, root) -> DataFrame``.  What it returns is
written as Parquet and read back as the next stage's documents, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm import mixing, quality, simhash
from stratus.llm.files import stored
from stratus.llm.queries import MIX_WEIGHTS, contamination, encode_sequences
from stratus.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_row`` of their own each: the number of their file and their place in it.

    A doc_id may be null or repeated, so no stage tells documents apart by it.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:  # not read from files
        docs = stored(docs, "documents")
    file = F.col("_metadata.file_path")
    files = docs.select(file.alias("_file")).distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")))
    places = docs.select("*", file.alias("_file"), F.col("_metadata.row_index").alias("_place"))
    # One short row for each file, a millionth of the documents; else all texts would be shuffled.
    placed = places.join(F.broadcast(files), "_file")
    return placed.withColumn("_row", F.shiftleft(F.col("_number").cast("long"), 40) + F.col("_place")).drop("_file", "_number", "_place")


def _without(docs: DataFrame, name: str, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` but for the rows that ``rejected`` returns the doc_id of, having got row numbers as doc_id."""
    rows = _numbered(docs)
    gone = stored(rejected(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row")), name)
    return rows.join(gone, "_row", "left_anti").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep; each row is judged by its own text, and a null text is rejected."""
    return _without(docs, "poor-documents", lambda rows: quality.judge(rows).where(~F.col("kept")))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of every group of near duplicates, exact copies and repeated rows included: the first one stored."""
    copies = lambda rows: simhash.near_duplicates(rows, shingle_words=4, max_bits=4).where("doc_id <> component_id")
    return _without(docs, "near-duplicates", copies)


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; a null text holds none."""
    return _without(docs, "contaminated-documents", lambda rows: contamination(spark, rows, root).where("contaminated"))


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them; other columns pass through, whatever their names."""
    others = {c: f"_other_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "source", "text")}
    mixed = mixing.emitted(mixing.mix(docs.withColumnsRenamed(others), MIX_WEIGHTS))
    return mixed.withColumnsRenamed({new: old for old, new in others.items()}).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the documents as sequences of token ids; a row for each document in them."""
    return encode_sequences(spark, docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mix", mixed_documents),
    ("token sequences", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take the documents of ``root`` through all stages."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
