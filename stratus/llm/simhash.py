"""Near-duplicate detection by SimHash fingerprints.

Each text gets a 64-bit fingerprint that changes in few bits when few words
change.  Texts are linked when their fingerprints differ in at most
``max_bits`` bits.

Finding the links without comparing all pairs: the fingerprint is cut into
two-bit segments, and a segment is represented by how many of its bits are set.
The Manhattan distance between two such count vectors never exceeds the number
of differing bits.  The vector is cut into three parts; of two linked
fingerprints, some two parts together are at most two steps apart.  Every two
parts are a point on a grid; each fingerprint is entered at its own point and at
all points one step away, so such a pair meets at some point.  Pairs that meet
are verified on their exact bits.  Where many fingerprints meet, they are told
apart by exact pieces of their bits.  Those that still meet in numbers, as in a
large group of near copies, are linked through the values a few flips away
instead of pair by pair.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.components import components
from stratus.llm.files import stored
from stratus.session import materialize

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Signed 64-bit SimHash of the XXH64 of all word shingles; 0 for a text without words."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = list(zip([0, *ends], ends[shingle_words - 1 :] or ends[-1:]))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), _BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s : e - 1], 42) for s, e in spans[at : at + _BLOCK]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, bits): the fingerprint of every document's whole text."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", bits("text").alias("bits"))


def _grid_points(prints: DataFrame, max_bits: int) -> DataFrame:
    """One row for every grid point at which a fingerprint is entered.

    A point packs its parts' number and the set-bit counts (0 to 2) of their segments, two bits each.
    """
    parts, chosen = (3, 2) if max_bits < 5 else (max_bits // 3 + 1, 1)
    borders = [64 // 2 * i // parts * 2 for i in range(parts + 1)]
    grids = []
    for number, some in enumerate(combinations(range(parts), chosen)):
        low_bits = sum(1 << i for part in some for i in range(borders[part], borders[part + 1], 2))
        segments = [i for i in range(0, 64, 2) if low_bits >> i & 1]
        other = "shiftrightunsigned(bits, 1)"
        counts = f"((bits ^ {other}) & {low_bits}L | shiftleft(bits & {other} & {low_bits}L, 1))"
        grids.append(f"struct({number}L AS grid, {counts} AS own, array({', '.join(map(str, segments))}) AS segments)")
    # One step up or down between the counts 0, 1 and 2 changes their bits by 1 or by 3.
    steps = "transform(filter(segments, i -> shiftrightunsigned(own, i) & 3 <> {}), i -> own ^ shiftleft({}L, i))"
    near = f"concat(array(own), {steps.format(2, 1)}, {steps.format(0, 3)})"
    return prints.select("rep", "bits", F.expr(f"inline(array({', '.join(grids)}))")).select(
        "rep", "bits", "grid", F.explode(F.expr(near)).alias("point")
    )


def _links_in_crowds(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that hold together all ``prints`` within ``max_bits`` bits of each other, in proportion to their number.

    Each fingerprint is entered under every value up to half of ``max_bits``
    flips away, so linked ones share a value, and those that share one are
    linked.  Only so many different fingerprints lie that close to a value.
    """
    flip = (
        "concat(array(struct(value, 64 AS last, flips)), transform(filter(sequence(0, 63), i -> i > last),"
        " i -> struct(value ^ shiftleft(1L, i) AS value, i AS last, flips + 1 AS flips)))"
    )
    entered = prints.select("rep", F.expr("bits AS value"), F.lit(-1).alias("last"), F.lit(0).alias("flips"))
    for _ in range((max_bits + 1) // 2):
        entered = entered.select("rep", F.explode(F.expr(flip)).alias("to")).select("rep", "to.*")
    # For an odd number of bits, two that both took the longer way are too far apart, but not from the others.
    near = F.min(F.when(F.col("flips") <= max_bits // 2, F.col("rep")))
    sharing = entered.groupBy("value").agg(near.alias("a"), F.collect_list("rep").alias("b")).where("a IS NOT NULL AND size(b) > 1")
    return sharing.select("a", F.explode("b").alias("b")).where("a <> b").distinct()


def _in_pieces(entries: DataFrame, max_bits: int) -> DataFrame:
    """Each entry once for every one of ``max_bits`` + 1 pieces of its bits; fingerprints close enough are equal in one of them."""
    borders = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    cut = "struct({}L AS piece, shiftrightunsigned(shiftleft(bits, {}), {}) AS value)"
    pieces = [cut.format(i, 64 - high, 64 - high + low) for i, (low, high) in enumerate(zip(borders, borders[1:]))]
    return entries.select("rep", "bits", "grid", "point", F.expr(f"inline(array({', '.join(pieces)}))"))


def _meeting(entries: DataFrame, key: list[str]) -> DataFrame:
    """Entries that share ``key`` with others, with the ``count`` of those that do and the least ``bits`` among them, ``lead``.

    They are counted where they meet, so all entries are shuffled once; joining them with their counts would take two shuffles.
    """
    together = Window.partitionBy(*key)
    counted = entries.withColumns({"count": F.count("*").over(together), "lead": F.min("bits").over(together)})
    return stored(counted.where("count > 1"), "grid-entries")


def _close_pairs(entries: DataFrame, key: list[str], max_bits: int, through_lead: bool = False) -> DataFrame:
    """Pairs (a, b) that share ``key`` and differ in 1 to ``max_bits`` bits.

    With ``through_lead``, two that are both that close to ``lead``, the least of those that meet, are linked to it only.
    """
    left, right = entries.alias("l"), entries.alias("r")
    close = [f"l.{c} = r.{c}" for c in key] + ["l.bits < r.bits", f"bit_count(l.bits ^ r.bits) <= {max_bits}"]
    if through_lead:
        close.append(f"(l.bits = l.lead OR bit_count(l.bits ^ l.lead) > {max_bits} OR bit_count(r.bits ^ l.lead) > {max_bits})")
    return left.join(right, F.expr(" AND ".join(close))).select(F.col("l.rep").alias("a"), F.col("r.rep").alias("b"))


def links(prints: DataFrame, max_bits: int = 4, crowd: int = 8) -> DataFrame:
    """Pairs (a, b) of ``rep`` whose ``bits`` differ in 1 to ``max_bits`` bits, enough of them to connect all such pairs.

    ``prints`` has every fingerprint once.  All pairs that meet at a grid point
    are compared unless more than ``crowd`` fingerprints are entered there.
    The more texts there are, the more of them meet, so such a crowd is first
    split by pieces of the bits.  Where more than eight times ``crowd`` still
    meet, they are linked by ``_links_in_crowds``, as their pairs would grow
    with the square of their number.
    """
    point = ["grid", "point"]
    piece = [*point, "piece", "value"]
    entered = _meeting(_grid_points(prints, max_bits), point)
    split = _meeting(_in_pieces(entered.where(F.col("count") > crowd), max_bits), piece)
    pairs = _close_pairs(entered.where(F.col("count") <= crowd), point, max_bits)
    more = _close_pairs(split.where(F.col("count") <= 8 * crowd), piece, max_bits, through_lead=True)
    crowded = split.where(F.col("count") > 8 * crowd).select("rep", "bits").distinct()
    return pairs.unionAll(more).unionAll(_links_in_crowds(crowded, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints are linked, directly or through others.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of the group.  Null, empty and blank texts
    have fingerprint zero and are linked like any other.  Rows with a null
    doc_id get the component of their exact fingerprint, or null if that has no
    id at all.  Other columns are ignored.
    """
    each = materialize(with_fingerprints(docs, shingle_words))
    prints = materialize(each.groupBy("bits").agg(F.min("doc_id").alias("rep")))
    roots = components(links(prints.where("rep IS NOT NULL"), max_bits))
    groups = prints.join(roots, F.col("rep") == F.col("node"), "left").select(
        F.col("bits"), F.coalesce("root", "rep").alias("component_id")
    )
    return each.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
