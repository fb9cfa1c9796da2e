"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to appear ``target / size of the source``
times.  Documents are put in order of size and their expected copies are summed
up along it; with one random offset for the source, a document is emitted once
for each whole number that its stretch of the running sum crosses.  Copies are
thus spread evenly over all document sizes, and the words taken come close to
the target even if sizes vary widely.  Documents so large that one copy more or
less would miss the target get whole numbers of copies first, chosen so that the
others can still make up the difference.

The running sum of a source is not one task's work: documents fall into blocks
of similar size, the blocks' sums are added up first, and each block continues
from where the ones before it end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.files import stored

#: Expected copies are summed as whole numbers of this fraction, so that no order of adding changes them.
_UNIT = 1 << 24
#: Documents of one source and size are dealt to so many blocks, and one more for each so many words of the source.
_BLOCKS_A_SIZE, _BLOCK_WORDS = 16, 20_000_000
#: Block of the documents that are placed one by one.
_LARGE = 1 << 20


def word_count(text: Column) -> Column:
    """Number of words, separated by spaces, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give ``sources`` (source, ...) the weights in turn, in code point order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))


def capped_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Share the sum of all ``source_size`` by ``weight``, no source above ``most`` times its size.

    ``sources`` has one row per source.  What a capped source leaves is shared
    by weight among the others until none is above its cap.  Adds ``target``.
    """
    cap = most * F.col("source_size")
    # As the level of words per weight rises, sources reach their caps in this order.
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    levels = sources.withColumn("level", left / F.sum("weight").over(onwards))
    # Below a source's cap, its level holds for all that follow; later ones assume too much was taken.
    shared = F.max(F.when(F.col("level") * F.col("weight") <= cap, F.col("level"))).over(everywhere)
    return levels.withColumn("target", F.least(cap, shared * F.col("weight"))).drop("level")


def _placed_first(most: int) -> str:
    """Copies of each of ``sizes``, largest first, with the words and the size left for all other documents.

    Each takes the number that lets the others, at 0 to ``most`` copies, come
    nearest to the target; of equally good ones, that nearest to the source's rate.
    """
    missed = f"greatest(0D, n * x - s.words, s.words - n * x - {most} * (s.left - x))"
    best = f"array_min(transform(sequence(0, {most}), n -> struct({missed} AS missed, abs(n - s.words / s.left) AS off, n AS n))).n"
    return (
        "aggregate(sizes, struct(target AS words, double(source_size) AS left, cast(array() AS array<int>) AS copies),"
        f" (s, x) -> transform(array({best}), n -> struct(s.words - n * x AS words, s.left - x AS left, concat(s.copies, array(n)) AS copies))[0])"
    )


def copies(docs: DataFrame, targets: DataFrame, most: int = 3, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``n_copies`` to ``docs`` (doc_id, source, size, ...).

    ``targets`` has source, source_size and target for every source of ``docs``,
    null included, and no target above ``most`` times its source_size.  No
    document gets more than ``most`` copies.  Equal seeds give equal results.
    Repeated rows are sampled one by one.  Columns that ``docs`` already has
    under the added names are replaced.
    """
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    # The planner knows the size of a stored table, so one row a source is sent to the documents.
    rates = stored(targets.select(source.alias("_source"), "source_size", "target"), "source-targets")
    chance = F.xxhash64(F.lit(seed), "doc_id")
    # At most 1000 documents of a source can be that large.
    large = (F.col("size") > 0) & (50 * F.col("size") >= F.greatest("target", F.col("source_size") / 20))
    docs = docs.drop("source_size", "target", "n_copies").withColumns({"_source": source, "_chance": chance}).join(rates, "_source").withColumns({
        "_class": F.when(large, _LARGE).otherwise(F.floor(F.log2(F.col("size") + 1) * 8)),
        "_slice": F.when(large, 0).otherwise(F.pmod("_chance", _BLOCKS_A_SIZE + F.floor(F.col("source_size") / _BLOCK_WORDS))),
    })
    block = ["_source", "_class", "_slice"]
    blocks = docs.groupBy(*block, "source_size", "target").agg(
        F.count("*").alias("count"), F.sort_array(F.collect_list(F.when(F.col("_class") == _LARGE, F.col("size"))), asc=False).alias("sizes")
    )
    whole = Window.partitionBy("_source")
    placed = blocks.withColumn("sizes", F.coalesce(F.max(F.when(F.col("_class") == _LARGE, F.col("sizes"))).over(whole), F.array().cast("array<long>")))
    placed = placed.withColumn("_first", F.expr(_placed_first(most)))
    rate = F.when(F.col("_first.left") > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(most)), F.col("_first.words") / F.col("_first.left")))).otherwise(0.0)
    placed = placed.withColumn("_share", F.floor(rate * _UNIT))
    earlier = whole.orderBy("_class", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(_UNIT))
    before = offset + F.coalesce(F.sum(F.col("count") * F.col("_share")).over(earlier), F.lit(0))
    placed = placed.select(*block, "_share", before.alias("_before"), F.when(F.col("_class") == _LARGE, F.col("_first.copies")).alias("_copies"))
    inside = Window.partitionBy(*block).orderBy(F.desc("size"), "_chance", "doc_id")
    docs = docs.join(placed, block).withColumn("_place", F.row_number().over(inside))
    end = F.col("_before") + F.col("_place") * F.col("_share")
    crossed = F.floor(end / _UNIT) - F.floor((end - F.col("_share")) / _UNIT)
    taken = F.when(F.col("_class") == _LARGE, F.get("_copies", F.col("_place") - 1).cast("long")).otherwise(crossed)
    return docs.withColumn("n_copies", taken).drop(*block, "_chance", "_share", "_before", "_copies", "_place")


def mix(docs: DataFrame, weights: list[float], most: int = 3, seed: int = 0) -> DataFrame:
    """``copies`` of all ``docs`` (doc_id, source, text, ...), sources weighted in turn and sized by their words.

    Also adds ``size``, the words of each text; null and blank texts have none
    and are taken as often as the smaller ones of their source, if it has any.
    """
    docs = docs.withColumn("size", word_count(F.col("text")))
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    return copies(docs, capped_targets(cyclic_weights(sources, weights), most), most, seed)


def emitted(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row of ``copies`` as often as it was taken."""
    return mixed.where("n_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "n_copies"))).drop(
        "_copy", "n_copies", "size", "source_size", "target"
    )
