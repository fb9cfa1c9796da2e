"""Finding and removing personal data, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Removing them alone may not hide whom a text is about: a rare name beside an
address says as much.  How much a word tells about a protected value is
estimated from the corpus as their pointwise mutual information over
documents, in proportion to all the information in the value itself.  Words
that tell nearly everything are treated like the value.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.files import stored
from stratus.session import materialize

_LOCAL = "[A-Za-z0-9._%+-]"
_PART = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Patterns find whole runs only, each tried once, so that long runs cost no more than short ones.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_DIGITS = "regexp_replace(s.value, '[^0-9]', '')"
#: What a match s must fulfil to count.
_VALID = {
    "email": "true",
    "ip": rf"s.value RLIKE '^{_PART}([.]{_PART}){{3}}$'",
    "card": f"""length({_DIGITS}) BETWEEN 12 AND 19 AND aggregate(
        transform(sequence(1, length({_DIGITS})), i -> int(substr(reverse({_DIGITS}), i, 1)) * if(i % 2 = 0, 2, 1)),
        0, (total, d) -> total + if(d > 9, d - 9, d)) % 10 = 0""",
    "phone": f"length({_DIGITS}) BETWEEN 9 AND 15",
}
_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _place(kind: int, valid: str) -> str:
    """Turn _matches and the _gaps between them into spans, which count characters."""
    start = "a.at + length(x.gap)"
    end = f"{start} + length(x.value)"
    span = f"struct({start} AS start, {kind} AS kind, {end} AS end, x.value AS value)"
    return f"""coalesce(filter(aggregate(
        zip_with(_gaps, _matches, (gap, value) -> struct(gap, value)),
        struct(0 AS at, CAST(array() AS {_SPANS}) AS found),
        (a, x) -> if(x.value IS NULL, a, struct({end} AS at, concat(a.found, array({span})) AS found)),
        a -> a.found), s -> {valid}), array())"""


def _find(docs: DataFrame, kind: int, pattern: Column, valid: str = "true") -> DataFrame:
    """Append to ``_spans`` what matches in ``_text``."""
    matched = docs.withColumn("_matches", F.regexp_extract_all("_text", pattern, F.lit(0)))
    split = matched.withColumn("_gaps", F.when(F.size("_matches") > 0, F.split("_text", pattern)))
    return split.withColumn("_spans", F.concat("_spans", F.expr(_place(kind, valid)))).drop("_matches", "_gaps")


def _listed(spans: str) -> str:
    kinds = ", ".join(f"'{k}'" for k in [*PATTERNS, "term"])
    return f"array_join(transform({spans}, s -> concat_ws(':', get(array({kinds}), s.kind), s.start, s.end)), ',')"


def _words(text: str) -> str:
    return f"filter(split({text}, '[\\\\x20\\\\x09-\\\\x0D]+'), w -> w <> '')"


def _surroundings(beside: int) -> str:
    """Each span's value with the words next to it; words cut at the border of what is looked at are kept as they are."""
    before = f"slice(reverse({_words('substr(_text, greatest(1, s.start - 99), least(s.start, 100))')}), 1, {beside})"
    after = f"slice({_words('substr(_text, s.end + 1, 100)')}, 1, {beside})"
    return f"transform(_spans, s -> struct(concat(s.kind, ':', s.value) AS entity, concat({before}, {after}) AS words))"


def _other_words() -> str:
    """The words of a text in order, without those that hold a value."""
    marked = r"""aggregate(array_sort(_spans), struct(0 AS at, '' AS out),
        (a, s) -> struct(greatest(a.at, s.end) AS at, concat(a.out, substr(_text, a.at + 1, greatest(0, s.start - a.at)), '\uFFFF') AS out),
        a -> concat(a.out, substr(_text, a.at + 1)))"""
    return f"if(size(_spans) > 0, filter({_words(marked)}, w -> NOT contains(w, '\\uFFFF')), array())"


def _revealing_terms(valued: DataFrame, texts: DataFrame, contexts: int, disclosed: float) -> DataFrame:
    """(term): words that stand in the same texts as a protected value and tell nearly all about it.

    ``valued`` has every different text with a value: _key, _near and _others.
    All counts are of different texts, so copies make no word look common.
    """
    # Near copies mostly agree in the least and the greatest hash of their word pairs, other texts hardly ever.
    hashes = "transform(_others, (w, i) -> xxhash64(w, get(_others, i + 1)))"
    sketch = F.expr(f"xxhash64(array_min({hashes}), array_max({hashes}))").alias("sketch")
    near = valued.select("_key", sketch, F.expr("inline(_near)"))
    entities = near.groupBy("entity").agg(
        F.count_distinct("_key").alias("n_entity"), F.greatest(F.count_distinct("words"), F.count_distinct("sketch")).alias("n")
    )
    often_seen = stored(near.join(entities.where(F.col("n") >= contexts).drop("n"), "entity"), "repeated-personal-data")
    beside = often_seen.select(
        "entity", "n_entity", F.explode(F.array_distinct("words")).alias("term"), F.xxhash64("words").alias("context"), F.lit(0).alias("whole")
    )
    anywhere = often_seen.select("_key", "entity", "n_entity", "sketch").distinct().join(valued.select("_key", "_others"), "_key").select(
        "entity", "n_entity", F.explode(F.array_distinct("_others")).alias("term"), F.col("sketch").alias("context"), F.lit(1).alias("whole")
    )
    pairs = stored(
        beside.unionAll(anywhere).groupBy("entity", "n_entity", "term", "whole", "context").agg(F.sum("whole").alias("n"))
        .groupBy("entity", "n_entity", "term").agg(F.sum("n").alias("n_both"), F.sum("whole").alias("n_whole"), F.count("*").alias("n"))
        .where((F.col("n_both") > 0) & (F.greatest("n_whole", F.col("n") - F.col("n_whole")) >= contexts)),
        "beside-personal-data",
    )
    different = texts.dropDuplicates(["_key"])
    total = texts.select("_key").distinct().count()
    words = different.select(F.explode(F.array_distinct(F.expr(_words("_text")))).alias("term"))
    often = words.groupBy("term").agg(F.count("*").alias("n_term"))
    told = F.log(total * F.col("n_both") / (F.col("n_entity") * F.col("n_term"))) / F.log(total / F.col("n_entity"))
    return pairs.join(often, "term").where((F.col("n_entity") < total) & (told >= disclosed)).select("term").distinct()


def _term_texts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(_key, term) for each text in which one of ``terms`` stands."""
    words = texts.select("_key", F.explode(F.array_distinct(F.expr(_words("_text")))).alias("term"))
    return words.join(terms.select("term").distinct(), "term", "left_semi")


def find_personal_data(docs: DataFrame, beside: int = 5, contexts: int = 3, disclosed: float = 0.9) -> DataFrame:
    """Find personal data in every whole text of ``docs`` (doc_id, text).

    Returns a row per input row: doc_id, n_email, n_ip, n_card, n_phone,
    n_terms, base_sha256 (of the pattern matches as kind:start:end,
    comma-joined), spans (all of them, with revealing words as ``term``) and
    found, the spans as an array.  A word is one if it stands anywhere in at
    least ``contexts`` texts with one value that are no near copies, or within
    ``beside`` words of it in as many different surroundings, and tells the
    share ``disclosed`` of the value's information.  Null texts count as empty; other columns are ignored.
    """
    # Equal texts have equal spans; the hash stands for the text wherever spans are brought together.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")).withColumn("_key", F.xxhash64("_text", F.length("_text")))
    found = texts.withColumn("_spans", F.expr(f"CAST(array() AS {_SPANS})"))
    for kind, (name, pattern) in enumerate(PATTERNS.items()):
        found = _find(found, kind, F.lit(pattern), _VALID[name])
    near = F.expr(_surroundings(beside)).alias("_near")
    base = materialize(found.select("doc_id", "_key", F.array_sort("_spans").alias("_spans"), near, F.expr(_other_words()).alias("_others")))
    valued = stored(base.where(F.size("_spans") > 0).select("_key", "_near", "_others").dropDuplicates(["_key"]), "texts-with-personal-data")
    terms = stored(_revealing_terms(valued, texts, contexts, disclosed), "revealing-terms")

    # All terms of a text are looked for at once, as it can have many.
    quoted = F.concat(F.lit(r"\Q"), F.replace("term", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    told = stored(
        _term_texts(texts, terms).groupBy("_key").agg(F.array_join(F.collect_set(quoted), "|").alias("terms")), "texts-with-revealing-terms"
    )
    whole = F.concat(F.lit(r"(?<![^\x20\x09-\x0D])(?:"), "terms", F.lit(r")(?![^\x20\x09-\x0D])"))
    placed = _find(texts.join(told, "_key").withColumn("_spans", F.expr(f"CAST(array() AS {_SPANS})")), len(PATTERNS), whole)
    extra = placed.groupBy("_key").agg(F.array_distinct(F.flatten(F.collect_set("_spans"))).alias("_more"))
    every = base.join(extra, "_key", "left").withColumn(
        "found", F.when(F.col("_more").isNull(), F.col("_spans")).otherwise(F.array_sort(F.concat("_spans", "_more")))
    )
    counts = [f"CAST(size(filter(found, s -> s.kind = {k})) AS long) AS n_{n}" for k, n in enumerate([*PATTERNS, "terms"])]
    return every.selectExpr("doc_id", *counts, f"sha2({_listed('_spans')}, 256) AS base_sha256", f"{_listed('found')} AS spans", "found")


def sanitise(text: Column, found: Column) -> Column:
    """``text`` with every span of ``found`` replaced by its kind, as in <email>; of overlapping ones, the first."""
    kinds = F.array(*map(F.lit, [*PATTERNS, "term"]))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def put(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        out = F.concat(done["out"], before, F.lit("<"), F.get(kinds, span["kind"]), F.lit(">"))
        return F.when(span["start"] >= done["at"], F.struct(span["end"].alias("at"), out.alias("out"))).otherwise(done)

    return F.aggregate(found, start, put, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
