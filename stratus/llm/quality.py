"""Document quality by weak supervision.

Rules about a text's form each vote that it is good or bad, or abstain where
they have nothing to say.  How often each rule is right isn't known; it is
estimated from how the rules agree over the whole corpus, by expectation
maximisation.  A document is then judged by the probability that it is good
given all its votes, so one odd trait does not reject it.

Everything runs as DataFrame expressions.  The estimation itself works on how
often each combination of votes occurs, a table whose size depends on the
number of rules and not on the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.session import materialize

_WHITE = r"[\\x20\\x09-\\x0D]+"
_REPEATED = """
    aggregate(
        sort_array(transform(
            filter(sequence(1, size(_places)), k -> get(_places, k - 1).h = get(_places, k).h OR get(_places, k - 1).h = get(_places, k - 2).h),
            k -> get(_places, k - 1).i)),
        named_struct('n', 0L, 'last', -3),
        (seen, i) -> named_struct('n', seen.n + least(3, i - seen.last), 'last', i),
        seen -> seen.n)
"""

#: Rule name: (votes bad if, votes good if); neither means that it abstains.
RULES = {
    "length": ("n_words < 20", "n_words >= 100"),
    "word_length": ("word_chars < 2.5 * n_words OR word_chars > 12 * n_words", "word_chars BETWEEN 3.5 * n_words AND 9 * n_words"),
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols <= 0.01 * n_words"),
    "repeated_lines": ("n_dup_lines > 0.3 * n_lines", "n_dup_lines <= 0.05 * n_lines AND n_lines > 1"),
    "repeated_words": ("n_repeat_words > 0.3 * n_words", "n_repeat_words <= 0.1 * n_words AND n_words > 20"),
    "table": ("n_bars > 0.1 * n_words", "n_bars <= 0.01 * n_words"),
    "letters": ("n_letters < 0.7 * word_chars", "n_letters >= 0.85 * word_chars"),
}


def measure(docs: DataFrame) -> DataFrame:
    """Counts of every whole text of ``docs`` (doc_id, text), of which a null one has none.

    n_words, word_chars (characters in words), n_symbols (of #*$%&|<>),
    n_lines (with a word), n_dup_lines (equal to an earlier one), n_letters, n_bars
    (cell borders) and n_repeat_words (words inside three-word sequences that occur again).
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", text.alias("_text")).selectExpr(
        "doc_id", "_text",
        f"array_remove(split(_text, '{_WHITE}'), '') AS _words",
        r"filter(split(_text, '\n'), x -> x RLIKE '[^\\x20\\x09-\\x0D]') AS _lines",
    )
    hashed = split.selectExpr(
        "doc_id", "size(_words) AS n_words",
        r"char_length(translate(_text, ' \t\n\u000B\u000C\r', '')) AS word_chars",
        "char_length(_text) - char_length(translate(_text, '#*$%&|<>', '')) AS n_symbols",
        r"char_length(_text) - char_length(translate(_text, '|\t', '')) AS n_bars",
        r"char_length(regexp_replace(_text, '[^\\p{L}]+', '')) AS n_letters",
        "size(_lines) AS n_lines", "size(_lines) - size(array_distinct(_lines)) AS n_dup_lines",
        "if(size(_words) < 3, array(), transform(sequence(0, size(_words) - 3),"
        " i -> xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)))) AS _hashes",
    )
    sorted_places = "if(size(array_distinct(_hashes)) = size(_hashes), NULL, sort_array(transform(_hashes, (h, i) -> struct(h, i))))"
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_letters", "n_bars"]
    return hashed.selectExpr("doc_id", *counts, f"{sorted_places} AS _places").selectExpr(
        "doc_id", *(f"CAST({c} AS long) AS {c}" for c in counts), f"if(_places IS NULL, 0L, {_REPEATED}) AS n_repeat_words"
    )


def votes(rules: dict[str, tuple[str, str]] = RULES) -> list[Column]:
    """A column for each rule: 1 good, -1 bad, 0 abstains."""
    return [F.expr(f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END").alias(f"vote_{name}") for name, (bad, good) in rules.items()]


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> tuple[float, list[tuple[float, float]]]:
    """Share of good documents, and each rule's chance to be right on good and on bad ones.

    ``patterns`` counts each combination of votes.  A rule is held to call bad
    documents bad at least as often as good ones, which tells the two apart.
    Most rules miss most bad documents, so their good votes count for little.
    """
    rules = len(next(iter(patterns), ()))
    share, right = 0.9, [(0.95, 0.4)] * rules
    for _ in range(rounds):
        good = {p: n * posterior(p, share, right) for p, n in patterns.items()}
        bad = {p: n - good[p] for p, n in patterns.items()}
        share = min(0.99, max(0.5, sum(good.values()) / max(sum(patterns.values()), 1)))
        right = []
        for j in range(rules):
            on_good = _share(good, j, 1, 0.95)
            right.append((on_good, max(1 - on_good, _share(bad, j, -1, 0.4))))
    return share, right


def _share(weights: dict[tuple[int, ...], float], rule: int, vote: int, before: float) -> float:
    """Share of ``vote`` among a rule's votes, drawn towards ``before`` where it votes rarely."""
    agreed = sum(w for p, w in weights.items() if p[rule] == vote)
    voted = sum(w for p, w in weights.items() if p[rule])
    return min(0.995, max(0.005, (agreed + 10 * before) / (voted + 10)))


def _weights(right: tuple[float, float]) -> tuple[float, float]:
    """What a good and a bad vote add to the log odds of being good."""
    on_good, on_bad = right
    return math.log(on_good / (1 - on_bad)), math.log((1 - on_good) / on_bad)


def posterior(pattern: tuple[int, ...], share: float, right: list[tuple[float, float]]) -> float:
    odds = math.log(share / (1 - share))
    for vote, chances in zip(pattern, right):
        odds += 0 if not vote else _weights(chances)[0 if vote > 0 else 1]
    return 1 / (1 + math.exp(-odds))


def judge(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Measure all ``docs`` (doc_id, text), estimate the rules' accuracies, and judge each document.

    Returns the counts of ``measure`` with base_failed (under 50 words, or more
    than half of them repeated), good_probability, and kept (base passed and
    probability at least ``least``).  Empty and null texts fail.  Every row is
    judged by itself, repeated or not; other columns are ignored.
    """
    voted = materialize(measure(docs).select("*", *votes()))
    names = [f"vote_{name}" for name in RULES]
    counted = voted.groupBy(*names).count().collect()  # at most 3 to the power of the number of rules
    share, right = estimate({tuple(row[:-1]): row[-1] for row in counted})
    odds = F.lit(math.log(share / (1 - share)))
    for name, chances in zip(names, right):
        good, bad = _weights(chances)
        odds += F.when(F.col(name) > 0, good).when(F.col(name) < 0, bad).otherwise(0.0)
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return voted.withColumn("base_failed", failed).withColumn("good_probability", 1 / (1 + F.exp(-odds))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("good_probability") >= least)
    )
