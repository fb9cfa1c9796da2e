"""Removing lines that repeat, exactly or with a few characters changed.

Two lines within ``edits`` edits of each other are found without comparing all
pairs.  A line is cut into one segment more than edits are allowed, so at least
one segment of it stands unchanged in the other line, shifted by no more than
the edits before it.  Segments are indexed under their line's length; every
line looks up its own substrings at the few places where a segment of a line
of each possible length can stand.  What meets is first held against a lower
bound from letter counts and then measured with a banded edit distance.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.components import components
from stratus.llm.files import stored


#: Characters whose counts are compared before lines are measured.
_COUNTED = "abcdefghijklmnopqrstuvwxyz "


def _segment(length: str, i: int, edits: int, shift: int = 0) -> str:
    """Key of segment ``i`` of a line of ``length``, looked for ``shift`` places further on."""
    start, end = f"({i} * ({length}) DIV {edits + 1})", f"({i + 1} * ({length}) DIV {edits + 1})"
    # 48 bits tell segments apart well enough, as lines that meet are measured anyway.
    return f"shiftrightunsigned(xxhash64({length}, {i}, substr(line, int({start}) + {1 + shift}, int({end} - {start}))), 16)"


def _segments(edits: int) -> str:
    return f"array({', '.join(_segment('size', i, edits) for i in range(edits + 1))})"


def _substrings(edits: int) -> str:
    """Keys under which lines of equal or smaller length may share a segment with this one."""
    found = []
    for shorter in range(edits + 1):
        for i in range(edits + 1):
            after = edits - i  # a segment can't have moved further than edits remain on either side
            for shift in range(max(-i, shorter - after), min(i, shorter + after) + 1):
                found.append(_segment(f"size - {shorter}", i, edits, shift))
    return f"array({', '.join(found)})"


def _letters() -> str:
    """How often each letter occurs, modulo 4, in Gray code: one more or less changes one bit, so an edit changes two at most."""
    # 180 holds the codes of 0 to 3, two bits each.
    count = "(octet_length(line) - octet_length(replace(line, '{}', '')))"
    codes = (f"shiftleft(bigint(shiftright(180, 2 * ({count.format(c)} & 3)) & 3), {2 * i})" for i, c in enumerate(_COUNTED))
    return " | ".join(codes)


def similar_lines(lines: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs (a, b) of ``id`` whose different ``line`` are within ``edits`` edits; ``lines`` has each line once, with its ``letters``."""
    sized = lines.select("id", "line", F.length("line").alias("size"), "letters")
    index = sized.select("id", "letters", F.explode(F.expr(_segments(edits))).alias("key")).alias("l")
    probes = sized.select("id", "letters", F.explode(F.expr(_substrings(edits))).alias("key")).alias("r")
    possible = F.expr(f"l.key = r.key AND l.id <> r.id AND bit_count(l.letters ^ r.letters) <= {2 * edits}")
    met = index.join(probes, possible).select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b"))
    met = stored(met.distinct(), "similar-lines")
    left, right = (lines.select(F.col("id").alias(x), F.col("line").alias(f"line_{x}")) for x in "ab")
    near = F.levenshtein("line_a", "line_b", edits) >= 0
    return met.join(left, "a").join(right, "b").where(near).select("a", "b")


def repeated_lines(docs: DataFrame, edits: int = 2, least_length: int = 40, shortest: int = 10) -> DataFrame:
    """Say which lines of ``docs`` (doc_id, text) repeat others.

    Lines are equal if they are the same but for blanks at their ends, or,
    from ``least_length`` characters on, within ``edits`` edits of each other,
    directly or through other lines.  Shorter lines may differ by one edit; below
    ``shortest`` characters that makes another word, so they must be the same.
    The first of them by doc_id and place stays.  Blank lines are left alone.

    Returns a row per input row: doc_id, n_lines (not blank) and repeated, the
    places of the lines to drop, from 0.  Null texts have no lines.
    Equal rows keep equal lines.  Rows without a doc_id drop none.  Other columns are ignored.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    each = docs.select("doc_id", F.posexplode(lines).alias("place", "line")).select(
        "doc_id", "place", F.btrim("line", F.lit(" \t\r")).alias("line")
    ).where("line <> ''").withColumn("id", F.xxhash64("line"))
    compared = F.when(F.length("line") >= shortest, F.col("line")).alias("line")
    distinct = stored(
        each.groupBy("id").agg(F.min(F.struct("doc_id", "place", compared)).alias("first"), F.count("*").alias("n"))
        .select("id", F.struct("first.doc_id", "first.place").alias("first"), "first.line", "n")
        .withColumn("letters", F.expr(_letters())).withColumnsRenamed({"id": "hash"})
        .withColumn("id", F.monotonically_increasing_id()),  # small numbers take less room in the join than hashes
        "distinct-lines",
    )
    compared = distinct.where("line IS NOT NULL").select("id", "line", "letters")
    near = similar_lines(compared.where(F.length("line") >= least_length), edits)
    # Lines just long enough take part twice, as a shorter one may lack a character of theirs.
    near_short = similar_lines(compared.where(F.length("line") <= least_length), min(1, edits))
    roots = components(near.unionAll(near_short))
    grouped = distinct.join(roots, F.col("id") == F.col("node"), "left").select("hash", "first", "n", F.coalesce("root", "id").alias("root"))
    kept = grouped.groupBy("root").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1").drop("n")
    again = stored(grouped.select("hash", "root").join(kept, "root").select(F.col("hash").alias("id"), "kept"), "repeated-lines")
    places = each.join(again, "id").where(~F.struct("doc_id", "place").eqNullSafe(F.col("kept"))).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("place")).alias("repeated")
    )
    n_lines = F.size(F.filter(lines, lambda x: F.btrim(x, F.lit(" \t\r")) != "")).cast("long").alias("n_lines")
    return docs.select("doc_id", n_lines).join(places, "doc_id", "left").withColumn(
        "repeated", F.coalesce("repeated", F.array().cast("array<int>"))
    )


def without_lines(text: Column, places: Column) -> Column:
    """``text`` without the lines at ``places``."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(places, i)), "\n")
