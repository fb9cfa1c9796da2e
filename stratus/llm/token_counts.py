"""Running token totals by source, language and tokenizer version.

Totals are never recounted from the corpus.  Each batch of changes appends
signed rows: what a document now counts is added, what it counted before is
taken away.  Summing the rows gives the totals at any time.

A batch is committed when its rows in ``totals`` appear, which Spark does in
one step after all tasks ended.  Committing the same batch again changes
nothing, and what a failed attempt left is ignored and then overwritten.  One
batch is committed at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.tokens import encoder

KEYS = ["source", "lang", "tokenizer"]
_COUNTED = "doc_id long, source string, lang string, tokenizer string, n_tokens long, sign int, batch string"
_TOTALS = "source string, lang string, tokenizer string, documents long, tokens long, batch string"


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, source, lang, n_tokens): tokens of every whole text; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, counts = encoder(tokenizer_json).encode(batch.column(3))
            yield pa.record_batch([*batch.columns[:3], pa.array(counts)], names=["doc_id", "source", "lang", "n_tokens"])

    return docs.select("doc_id", "source", "lang", "text").mapInArrow(
        count, "doc_id long, source string, lang string, n_tokens long"
    )


class TokenLedger:
    """Signed token counts below one folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self._folder}/{name}"
        jvm = self._spark._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        if not target.getFileSystem(self._spark._jsc.hadoopConfiguration()).exists(target):
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).parquet(path)

    def _write(self, rows: DataFrame, name: str) -> None:
        rows.write.partitionBy("batch").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            f"{self._folder}/{name}"
        )

    def _committed(self) -> DataFrame:
        return self._read("totals", _TOTALS).select("batch").distinct()

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens); groups that have no document left are absent."""
        sums = self._read("totals", _TOTALS).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0 OR tokens <> 0")

    def commit(self, batch: str, docs: DataFrame, tokenizer_json: str, version: str, deleted: DataFrame | None = None) -> None:
        """Apply new or changed ``docs`` (doc_id, source, lang, text) and ``deleted`` (doc_id).

        A document counts once for each tokenizer version.  Sources and
        languages may be null and form groups of their own.  Rows repeated
        under one doc_id count as one document, the one with the most tokens;
        rows without a doc_id are counted but can't be revised.  A deletion
        takes away what this version counted.  Other columns are ignored.
        """
        if not self._committed().where(F.col("batch") == batch).isEmpty():
            return
        added = count_tokens(docs, tokenizer_json).withColumn("tokenizer", F.lit(version))
        # Rows without a doc_id are told apart by their place, so that texts are encoded once for all rows.
        alone = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
        added = added.withColumn("alone", alone).groupBy("doc_id", "alone").agg(
            F.max(F.struct("n_tokens", "source", "lang", "tokenizer")).alias("now")
        ).select("doc_id", "now.source", "now.lang", "now.tokenizer", "now.n_tokens", F.lit(1).alias("sign"))

        earlier = self._read("counted", _COUNTED).where(F.col("tokenizer") == version)
        counted = earlier.join(self._committed(), "batch", "left_semi").groupBy("doc_id", *KEYS, "n_tokens").agg(
            F.sum("sign").alias("sign")
        ).where("sign > 0")
        touched = docs.select("doc_id")
        if deleted is not None:
            touched = touched.unionAll(deleted.select("doc_id"))
        removed = counted.join(touched, "doc_id", "left_semi").withColumn("sign", -F.col("sign"))

        changes = added.unionByName(removed).withColumn("batch", F.lit(batch))
        self._write(changes.select("doc_id", *KEYS, "n_tokens", F.col("sign").cast("int"), "batch"), "counted")
        written = self._read("counted", _COUNTED).where(F.col("batch") == batch)
        totals = written.groupBy(*KEYS, "batch").agg(
            F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens")
        )
        self._write(totals.select(*KEYS, "documents", "tokens", "batch"), "totals")
