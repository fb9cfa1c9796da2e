"""ISO-8601 parsing against Python's own parser on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratus.functions.times import ISO_TIMESTAMP_PATTERN, iso_text_to_utc

PATTERN = re.compile(ISO_TIMESTAMP_PATTERN)

parts = st.tuples(
    st.integers(1990, 2040),
    st.integers(0, 13),
    st.integers(0, 32),
    st.integers(0, 25),
    st.integers(0, 61),
    st.one_of(st.none(), st.integers(0, 61)),
    st.one_of(st.none(), st.integers(0, 999999)),
    st.sampled_from(["", "Z", "+00:00", "-03:00", "+05:30", "+1"]),
)


def _text(p):
    y, mo, d, h, mi, s, frac, zone = p
    text = f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}"
    if s is not None:
        text += f":{s:02d}"
        if frac is not None:
            text += f".{frac:06d}"
    return text + zone


def _expected(text):
    if not PATTERN.match(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


@settings(max_examples=1, deadline=None)
@given(st.lists(parts, min_size=300, max_size=300))
def test_parser_agrees_with_python(spark, samples):
    texts = sorted({_text(p) for p in samples})
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ts for r in df.select("t", iso_text_to_utc(F.col("t")).alias("ts")).collect()}
    for t in texts:
        assert got[t] == _expected(t), t


def test_nothing_may_follow_the_time(spark):
    from stratus.functions.times import iso_text_to_utc

    texts = spark.createDataFrame([("2026-02-21T18:15\n",), ("2026-02-21T18:15 ",), ("2026-02-21T18:15",)], "t string")
    assert [r[0] is None for r in texts.select(iso_text_to_utc(texts.t)).collect()] == [True, True, False]
