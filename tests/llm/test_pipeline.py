"""Stages of the corpus pipeline decide about rows, not about ids, and pass other columns through."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

GOOD = (
    "The old mill by the river was sold last year. Its new owner, who grew up nearby, wants to open a small bakery there. "
    "People in the village are glad, because the nearest shop is far away and the bus comes only twice a day. "
    "If all goes well, the first bread will be on the shelves before the end of the summer, and there will be coffee too."
)


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def _docs(spark, *rows):
    columns = "doc_id long, text string, lang string, source string, n_chars long, size string"
    return spark.createDataFrame([(i, text, "en", source, len(text or ""), "kept") for i, text, source in rows], columns)


def test_quality_judges_each_row(spark, root):
    docs = _docs(spark, (1, GOOD, "a"), (1, "bad", "a"), (None, "bad", "a"), (None, GOOD, "a"), (2, None, "a"))
    kept = pipeline.good_documents(spark, docs, root)
    assert kept.columns == docs.columns and sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, GOOD), (1, GOOD)]


def test_one_of_equal_texts_stays(spark, root):
    docs = _docs(spark, *[(i, GOOD, "a") for i in (1, 1, 2, None)], (1, "another text altogether", "a"))
    assert {r.text for r in pipeline.distinct_documents(spark, docs, root).collect()} == {GOOD, "another text altogether"}
    assert pipeline.distinct_documents(spark, docs, root).count() == 2


def test_benchmark_passages_go_by_row(spark, root):
    item = spark.read.parquet(f"{root}/benchmark.parquet").where(F.size(F.split("text", " ")) > 12).first().text
    kept = pipeline.clean_documents(spark, _docs(spark, (1, f"so {item} it is", "a"), (1, GOOD, "a"), (None, None, "a")), root)
    assert {r.text for r in kept.collect()} == {GOOD, None}


def test_mix_and_sequences_take_any_columns(spark, root):
    docs = _docs(spark, *[(i % 7 or None, GOOD, "ab"[i % 2]) for i in range(40)])
    mixed = pipeline.mixed_documents(spark, docs, root)
    assert mixed.columns == docs.columns and {r.size for r in mixed.collect()} == {"kept"}
    assert pipeline.training_sequences(spark, mixed, root).count() == mixed.count()


def test_stages_take_no_documents(spark, root):
    for _, stage in pipeline.STAGES:
        assert stage(spark, _docs(spark, (1, GOOD, "a")).limit(0), root).count() == 0
