"""Corpus operators against plain Python on small made-up rows, odd ones included."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratus.llm import decontamination, elias_fano, files, line_dedup, mixing, page_text, personal_data, quality, simhash, token_counts, token_files
from stratus.llm.components import components
from stratus.llm.queries import TOKENIZER, _tokenizer
from stratus.llm.tokens import TextEncoder
from stratus.session import scratch_path

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i % 700} and" for i in range(4000))
TEXTS = [None, "", " \n\t", "One", "the quick brown fox jumps over the lazy dog " * 3, "the quick brown fox jumps over the lazy dog " * 3, "Émile naïve \U0001f600 don't\x00stop", LONG, LONG + " end"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b"][i % 3], "en", "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, target string")


def test_components_follow_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 90)], "a long, b long")
    roots = {r.node: r.root for r in components(edges).collect()}
    assert roots == {i: 1 for i in range(1, 41)} | {90: 90, 100: 90}


def test_near_duplicates_match_all_pairs(spark, docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    bits = {i: simhash.fingerprint(t) % 2**64 for i, t in enumerate(TEXTS)}
    group = {i: i for i in bits}
    for _ in bits:
        group = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 4) for i in bits}
    assert {i: r.component_id for i, r in found.items()} == group
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_links_lose_no_pair(spark):
    random = np.random.default_rng(3)
    values = [int(random.integers(-(2**63), 2**63))]
    for _ in range(150):
        flips = sum(1 << int(b) for b in random.choice(64, 3, replace=False))
        values.append((((values[random.integers(len(values))] % 2**64) ^ flips) + 2**63) % 2**64 - 2**63)
    values = sorted(set(values))
    prints = spark.createDataFrame(list(enumerate(values)), "rep long, bits long")
    found = {tuple(sorted((r.a, r.b))) for r in simhash.links(prints).collect()}
    near = lambda i, j: ((values[i] ^ values[j]) % 2**64).bit_count() <= 4
    assert found == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if near(i, j)}


@pytest.mark.parametrize("bits, crowd", [(4, 60), (5, 6)])
def test_crowds_of_fingerprints_stay_connected(spark, bits, crowd):
    random = np.random.default_rng(5)
    flipped = lambda value, n: value ^ sum(1 << int(b) for b in random.choice(64, n, replace=False))
    centres = [int(random.integers(2**62)) for _ in range(3)]
    values = sorted({flipped(c, int(random.integers(1, 5))) for c in centres for _ in range(crowd)} | {flipped(centres[0], 7) for _ in range(crowd)})
    prints = spark.createDataFrame([(i, v - 2**64 if v >= 2**63 else v) for i, v in enumerate(values)], "rep long, bits long")
    near = {(i, j) for i, v in enumerate(values) for j in range(i) if (v ^ values[j]).bit_count() <= bits}
    expected = components(spark.createDataFrame(list(near), "a long, b long")).collect()
    found = simhash.links(prints, bits, crowd=3)
    assert {(max(r.a, r.b), min(r.a, r.b)) for r in found.collect()} <= near
    assert sorted(components(found).collect()) == sorted(expected)


def test_unrelated_fingerprints_are_no_crowd(spark, monkeypatch):
    # Made-up fingerprints with one set bit in every segment: all meet at one grid point, but just the last two are close.
    random = np.random.default_rng(5)
    bits = [int(sum(1 << (2 * i + int(b)) for i, b in enumerate(random.integers(0, 2, 32)))) for _ in range(60)]
    bits.append(bits[-1] ^ 0b1111)
    prints = spark.createDataFrame([(i, b - (b >> 63 << 64)) for i, b in enumerate(bits)], "rep long, bits long")
    crowds = []
    link = simhash._links_in_crowds
    monkeypatch.setattr(simhash, "_links_in_crowds", lambda some, most: crowds.append(some.count()) or link(some, most))
    assert {tuple(sorted(r)) for r in simhash.links(prints).collect()} == {(59, 60)}
    assert crowds == [0]


def test_a_small_crowd_is_linked_through_its_least_fingerprint(spark, monkeypatch):
    # Made-up fingerprints, each two flips away from the least one: 20 near copies need few links and no flipped values.
    values = [0] + [0b11 << 3 * i for i in range(20)]
    prints = spark.createDataFrame(list(enumerate(values)), "rep long, bits long")
    crowds = []
    link = simhash._links_in_crowds
    monkeypatch.setattr(simhash, "_links_in_crowds", lambda some, most: crowds.append(some.count()) or link(some, most))
    assert {r.root for r in components(simhash.links(prints)).collect()} == {0}
    assert crowds == [0]


def test_token_files_return_every_id(spark, docs):
    folder = scratch_path(spark, "test")
    files = token_files.write_sequences(docs, folder, _tokenizer(), end_id=1, length=16)
    found = {r.doc_id: r for r in token_files.read_documents(files, folder).collect()}
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_str(_tokenizer()), 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    empty = token_files.write_sequences(docs.limit(0), folder, _tokenizer(), end_id=1)
    assert token_files.read_documents(empty, folder).count() == 0


def test_token_ledger_takes_revisions_once(spark, docs):
    ledger = token_counts.TokenLedger(spark, scratch_path(spark, "test"))
    encoder = TextEncoder(_tokenizer())
    size = lambda text: int(encoder.encode(pa.array([text], pa.string()))[1].sum())
    for _ in range(2):
        ledger.commit("1", docs, _tokenizer(), TOKENIZER)
    assert sum(r.tokens for r in ledger.totals().collect()) == sum(map(size, TEXTS))
    changed = spark.createDataFrame([(7, "now short", "b", "en")], "doc_id long, text string, source string, lang string")
    for _ in range(2):
        ledger.commit("2", changed, _tokenizer(), TOKENIZER, deleted=spark.createDataFrame([(8,)], "doc_id long"))
    totals = ledger.totals().collect()
    assert sum(r.tokens for r in totals) == sum(map(size, TEXTS[:7])) + size("now short")
    assert sum(r.documents for r in totals) == 8
    ledger.commit("3", docs.where("doc_id IN (4, 5)").withColumn("doc_id", F.lit(None).cast("long")), _tokenizer(), TOKENIZER)
    assert sum(r.documents for r in ledger.totals().collect()) == 10


def test_mix_reaches_targets(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 5}", "w " * (i % 40)) for i in range(3000)] + [(5000, None, None)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string"), [5.0, 2.0, 1.0])
    sums = mixed.groupBy("source").agg(F.sum(F.col("n_copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("n_copies").alias("most"))
    for row in sums.collect():
        assert abs(row.taken - row.target) <= 40 and row.most <= 3
    assert sorted(mixed.collect()) == sorted(mixed.collect())


def test_mix_with_documents_as_large_as_their_source(spark):
    sizes = {"a": [900, *[5] * 20], "b": [400, 300, *[1] * 50], "c": [70], "d": [0, 0], "e": [10] * 100, "f": [500, 450, 30, 0]}
    rows = [(i, s, "w " * n) for i, (s, n) in enumerate((s, n) for s, all_sizes in sizes.items() for n in all_sizes)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string"), [5.0, 2.0, 1.0])
    taken = {r.source: r for r in mixed.groupBy("source").agg(F.sum(F.col("n_copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("n_copies").alias("most")).collect()}
    # Targets by raising the level of words per weight until all words are shared.
    weight, words = dict(zip("abcdef", [5, 2, 1, 5, 2, 1])), {s: sum(n) for s, n in sizes.items()}
    low, high = 0.0, float(sum(words.values()))
    for _ in range(100):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(3 * words[s], level * weight[s]) for s in words) < sum(words.values()) else (low, level)
    for source, row in taken.items():
        assert row.target == pytest.approx(min(3 * words[source], level * weight[source]))
        reached = {0}
        for n in sizes[source]:
            reached = {r + n * k for r in reached for k in range(4)}
        assert abs(row.taken - row.target) <= min(abs(r - row.target) for r in reached) + 10 and row.most <= 3


def test_benchmark_passages_exact_and_near(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(0, f"so {passage.upper()} it is"), (1, passage.replace("six", "")), (2, None), (3, "short item"), (4, passage.replace("five six", "six five"))]
    folder = scratch_path(spark, "test")
    index = decontamination.build_index(spark.createDataFrame(rows, "doc_id long, text string"), folder)
    items = spark.createDataFrame([(1, passage), (1, passage), (2, "Short, item!"), (3, None), (4, "")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.n_near_items) for r in decontamination.find_passages(index, folder, items).collect()}
    assert found == {0: (14, 11, 1, 1), 1: (10, 0, 0, 0), 2: (0, 0, 0, 0), 3: (2, 2, 1, 1), 4: (11, 0, 0, 1)}


def test_quality_measures_and_verdict(spark, docs):
    found = {r.doc_id: r for r in quality.judge(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = WORDS.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(words), len(repeated))
    assert quality.judge(docs.limit(0)).count() == 0


def test_rules_learn_who_is_right():
    share, right = quality.estimate({(1, 1, 1): 900, (-1, -1, 1): 90, (1, -1, 1): 10})
    assert quality.posterior((1, 1, 1), share, right) > 0.9 and quality.posterior((-1, -1, 1), share, right) < 0.1


def test_revealing_names_are_found(spark):
    # The name and the address are made up for this test.
    rows = [(i, f"letter{i} number{i} from zebulon at z.q@mail.example about topic{i}") for i in range(5)] + [(i, f"plain text {i}") for i in range(10, 200)] + [(300, None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    text = spark.createDataFrame(rows, "doc_id long, text string").join(found, "doc_id").where("doc_id = 3")
    cleaned = text.select(personal_data.sanitise(F.col("text"), F.col("found"))).first()[0]
    assert "zebulon" not in cleaned and "<email>" in cleaned and "topic3" in cleaned
    assert found.where("doc_id >= 10 AND spans <> ''").count() == 0


def test_copies_hide_no_revealing_name(spark):
    # The name and the address are made up for this test.
    rows = [(i, f"letter{i} number{i} from zebulon at z.q@mail.example about topic{i}") for i in range(5)]
    rows += [(10 + i, rows[0][1]) for i in range(40)] + [(i, f"plain text {i}") for i in range(100, 300)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("doc_id < 100 AND n_terms = 0").count() == 0


def test_revealing_names_far_from_the_value(spark):
    # The names and addresses are made up for this test.
    body = lambda i: " ".join(f"word{i}x{j}" for j in range(30))
    rows = [(i, f"zebulon\n{body(i)}\nplease write to z.q@mail.example") for i in range(5)]
    rows += [(10 + i, f"quentin {i}\n{body(99)}\nplease write to q.r@mail.example") for i in range(3)]
    rows += [(i, f"plain text {i} please write to us") for i in range(100, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert all(found[i].startswith("term:0:7,email:") for i in range(5))
    assert all("term" not in found[i] for i in range(10, 13))  # near copies are no evidence


def test_repeated_lines_first_one_stays(spark):
    line = "this line is long enough to be compared by its characters"
    rows = [(1, f"{line}\nother"), (2, f"new\n{line.replace('long', 'lung')}\n\nother"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = line_dedup.repeated_lines(docs)
    assert {r.doc_id: (r.n_lines, r.repeated) for r in found.collect()} == {1: (2, []), 2: (3, [1, 3]), 3: (0, []), 4: (0, [])}
    kept = docs.join(found, "doc_id").where("doc_id = 2").select(line_dedup.without_lines(F.col("text"), F.col("repeated")))
    assert kept.first()[0] == "new\n"


def test_short_lines_repeat_with_one_edit(spark):
    short, longer = "Sign up for our letter", "exactly as long as is needed for edits.."
    assert len(longer) == 40
    rows = [(1, f"{short}\n{longer}\nyes"), (2, f"{short},\n{longer[:-1]}\nyet"), (3, "Sing up for our letter")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.repeated for r in found.collect()} == {1: [], 2: [0, 1], 3: []}


def test_page_text_drops_site_template(spark):
    page = "<body><div>Our site</div><div><p>Text &amp; more {0}<br>here<p>Next {0}</div><form>x</form><!-- c --></body>"
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(6)] + [(9, None, None)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Text & more {i} here\nNext {i}" for i in range(6)} | {9: ""}


def test_page_text_drops_template_inside_articles(spark):
    page = "<body><article><h1>Story {0}</h1><p>News {0}</p>{1}<div class='x'><p>Write to us</p><p>Call us</p></div></article></body>"
    quote = "<blockquote><p>As they said</p></blockquote>"
    rows = [(i, f"https://a.example/{i}", page.format(i, quote if i < 5 else "")) for i in range(40)]
    rows += [(100 + i, f"https://b.example/{i}", page.format(1, quote)) for i in range(8)]  # copies of one page
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "Story 1\nNews 1\nAs they said" and found[9] == "Story 9\nNews 9"
    assert found[103] == "Story 1\nNews 1\nAs they said\nWrite to us\nCall us"


def test_page_text_tells_articles_apart_below_a_masthead(spark):
    page = "<body><article><p>The Daily News of all the town</p><p>By our own reporter in the town</p><p>Read in two minutes</p><p>{0}</p><div><p>Write to us</p></div></article></body>"
    story = lambda i: " ".join(f"word{i * j % 97}" for j in range(1, 40))
    rows = [(i, f"https://a.example/{i}", page.format(story(i))) for i in range(40)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[7] == story(7)


def test_page_text_keeps_names_that_mean_something_else():
    kept = ['class="content ad-free"', 'id="search-and-rescue"', 'class="share-capital"', 'class="related-work"']
    dropped = ['class="site-footer"', 'class="x comment-list"', 'id="ad"', 'role="navigation"']
    text = lambda name: [b["text"] for b in page_text.parse_page(f"<div {name}><p>Text</p></div>")[0]]
    assert [text(n) for n in kept] == [["Text"]] * 4 and [text(n) for n in dropped] == [[]] * 4


def test_page_text_drops_template_of_a_section(spark):
    page = "<body><div>{1}</div><div><p>Text {0}</p></div></body>"
    rows = [(i, f"https://a.example/{'sport/' if i < 10 else ''}{i}", page.format(i, "Teams" if i < 10 else f"Note {i}")) for i in range(200)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Text 3" and found[50] == "Note 50\nText 50"


def test_elias_fano_finds_what_it_holds():
    random = np.random.default_rng(1)
    crowd = random.integers(0, 10**5, 3000) + (np.arange(3000) % 100 == 0) * 2**50  # nearly all keys share their high bits
    for top in (50, 10**6, 2**62, 10**5):
        keys = np.unique((crowd if top == 10**5 else random.integers(0, top, 3000)).astype(np.uint64))
        stored = elias_fano.encode(keys)
        assert (elias_fano.find(stored, keys) == np.arange(len(keys))).all()
        other = np.setdiff1d(random.integers(0, top, 3000).astype(np.uint64), keys)
        assert (elias_fano.find(stored, other) == -1).all()


def test_stored_texts_are_compressed_well(spark):
    names = files.stored(spark.range(3), "numbers").inputFiles()
    assert names and all(name.endswith(".zstd.parquet") for name in names)
