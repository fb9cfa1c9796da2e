"""Corpus jobs over the tables of one folder, each ``f(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import byte_pairs, decontamination, line_dedup, mixing, page_text, personal_data, quality, simhash, token_counts, token_files, token_links
from stratus.llm.tokens import read_tokenizer
from stratus.session import scratch_path
from stratus.sources.tables import read_table

#: Tokenizer of the token counts and sequence files, in the folder TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"

#: The byte-level and the piece tokenizer in that folder whose tokens are compared.
BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Sources in the order of their names take these weights in turn.
MIX_WEIGHTS = [5.0, 2.0, 1.0]


def _tokenizer(name: str = TOKENIZER) -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _piece_model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and documents by source, language and tokenizer, from a ledger that takes all documents as one batch."""
    ledger = token_counts.TokenLedger(spark, scratch_path(spark, "token-ledger"))
    ledger.commit("documents", read_table(spark, root, "documents"), _tokenizer(), TOKENIZER)
    return ledger.totals()


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(read_table(spark, root, "pages"))


def line_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document that repeat earlier ones, with up to two characters changed."""
    return line_dedup.repeated_lines(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Form measures of every document and whether to keep it."""
    return quality.judge(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where personal data and words that give it away stand in every document."""
    return personal_data.find_personal_data(read_table(spark, root, "documents")).drop("found")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mix in which sources weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix(docs, MIX_WEIGHTS)
    taken = (F.col("n_copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "source", "size", "source_size", "target", taken)


def token_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id sequences and describe each from the files read back."""
    return encode_sequences(spark, read_table(spark, root, "documents"))


def encode_sequences(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token-id sequences in a new folder of the shared scratch area and read them back."""
    folder = scratch_path(spark, "token-sequences")
    return token_files.read_documents(token_files.write_sequences(docs, folder, _tokenizer(), end_id=1), folder)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words and benchmark items that every document shares with the benchmark, ten words at a time."""
    return contamination(spark, read_table(spark, root, "documents"), root)


def contamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Index ``docs`` in a new folder of the shared scratch area and look the benchmark up in it."""
    folder = scratch_path(spark, "word-index")
    index = decontamination.build_index(docs, folder)
    return decontamination.find_passages(index, folder, read_table(spark, root, "benchmark"), window=10)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=4, max_bits=4)


def encoded_texts(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-pair token ids, and of the text that they decode to."""
    ids = byte_pairs.token_ids(F.col("text"), _tokenizer(BYTE_TOKENIZER))
    encoded = read_table(spark, root, "documents").select("doc_id", ids.alias("ids"))
    decoded = encoded.withColumn("decoded", byte_pairs.token_text(F.col("ids"), _tokenizer(BYTE_TOKENIZER)))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def linked_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how usual their links are in all documents."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    docs = read_table(spark, root, "documents")
    return token_links.link_tokens(docs, _tokenizer(BYTE_TOKENIZER), _piece_model(), digest).withColumnRenamed("groups", "groups_sha256")
