"""Byte-pair encoding, links between tokenizers and the trie of turns against plain Python."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm.byte_pairs import BytePairs, byte_letters, decode, token_ids, token_text
from stratus.llm.queries import BYTE_TOKENIZER, _piece_model, _tokenizer
from stratus.llm.token_links import BLOCK, link_tokens, pack, unpack
from stratus.llm.turn_trie import turn_trie

# Made-up texts: odd white space, marks that look like special tokens, runs and long words.
ODD = [None, "", " ", "  a   b  ", "\n\n x\t y \n", "a<|endoftext|>b </s>", "a" * 3000 + " z", "don't I'LL 's", "\0 a\0b", "½ x² 一二三", "a▁b", "🙂🙂é"]
_random = random.Random(4)
TEXTS = ODD + ["".join(_random.choices("ab'st \n\t\x1c\x85\xa0\0<|>é½一🙂12 .,- ▁", k=_random.randint(1, 50))) for _ in range(400)]
TEXTS += ["the cat sat"] * 30 + ["the the cat the the"] * 5


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_byte_pairs_match_the_library(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(_tokenizer(BYTE_TOKENIZER))
    encoded = docs.withColumn("ids", token_ids(F.col("text"), _tokenizer(BYTE_TOKENIZER)))
    for row in encoded.withColumn("decoded", token_text(F.col("ids"), _tokenizer(BYTE_TOKENIZER))).collect():
        expected = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (expected, tokenizer.decode(expected, skip_special_tokens=False))
    assert encoded.limit(0).count() == 0


def test_decoding_replaces_broken_characters():
    vocabulary = _tokenizer(BYTE_TOKENIZER)
    half = BytePairs(vocabulary).encode(["🙂"])[0][:1]
    assert decode(half, vocabulary) == "�" and decode(half[:0], vocabulary) == ""


def test_packed_sets_return_their_members():
    sets = [np.sort(np.random.default_rng(n).choice(BLOCK, n, replace=False)) for n in (0, 3, 4095, 4096, 1, 50_000, BLOCK)]
    which, place = unpack(pack(np.array([len(s) for s in sets]), np.concatenate(sets)))
    order = np.lexsort((place, which))
    assert (which[order] == np.repeat(np.arange(len(sets)), [len(s) for s in sets])).all()
    assert (place[order] == np.concatenate(sets)).all()


def _groups(text, tokenizer, pieces):
    letters = byte_letters()
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    bytes_a = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]), np.cumsum([len(x) for x in bytes_b])
    cuts = sorted({*ends_a.tolist()} & {*ends_b.tolist()})
    part = lambda ids, ends, low, high: [i for i, e in zip(ids, ends) if low < e <= high]
    return [(part(a, ends_a, low, high), part(b, ends_b, low, high)) for low, high in zip([0, *cuts], cuts)]


def test_links_match_all_pairs(spark, docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer, pieces = Tokenizer.from_str(_tokenizer(BYTE_TOKENIZER)), SentencePieceProcessor(model_proto=_piece_model())
    tokenizer.encode_special_tokens = True
    groups = [_groups(text or "", tokenizer, pieces) for text in TEXTS]
    links = [[(x, y) for a, b in found for x in a for y in b] for found in groups]
    count = Counter(pair for found in links for pair in set(found))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    found = {r.doc_id: r for r in link_tokens(docs, _tokenizer(BYTE_TOKENIZER), _piece_model()).collect()}
    assert len(found) == len(TEXTS)
    for i, (group, link) in enumerate(zip(groups, links)):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in group)
        expected = (text, len(group), len(link), sum(count[x] for x in link), sum(count[x] == best[x[0]] for x in link))
        assert (found[i].groups, found[i].n_groups, found[i].n_links, found[i].count_sum, found[i].n_best) == expected
        assert found[i].n_a == sum(len(a) for a, _ in group) and found[i].n_b == sum(len(b) for _, b in group)
    assert link_tokens(docs.limit(0), _tokenizer(BYTE_TOKENIZER), _piece_model()).count() == 0


def _trie(conversations):
    members, below, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(str(conv_id))
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                below[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"") + sum(saved[n] for n in below[node])
    digest = lambda node: hashlib.sha256(",".join(ends[node]).encode()).hexdigest()
    parent = lambda node: members[node[:-1]][0] if node else None
    return {(members[n][0], len(n), parent(n), len(members[n]), len(below[n]), leaves[n], saved[n], digest(n)) for n in members}


def test_trie_of_turns_matches_plain_python(spark):
    # Made-up chat turns: long shared beginnings, a crowd of equal conversations, repeated and null turns.
    long = [("user" if i % 2 else None, f"turn {i} é") for i in range(70)]
    conversations = {i: long[: 9 * i % 71] + [("user", f"end {i % 3}")] * (i % 2) for i in range(40)}
    conversations |= {100 + i: [("user", "hello"), ("assistant", None)] for i in range(300)}
    rows = [(c, None if i == 0 else i, r, t, 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, depth int")
    silent = spark.createDataFrame([(0,), (7000,), (None,)], "conv_id long")
    filled = {c: [(r or "", t or "") for r, t in turns] for c, turns in conversations.items()} | {7000: []}
    assert {tuple(r) for r in turn_trie(turns, silent).collect()} == _trie(filled)
    assert turn_trie(turns.limit(0)).count() == 0


def test_repeated_turns_count_each(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a")]  # made-up turns with one number
    found = turn_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {tuple(r) for r in found.collect()} == _trie({1: [("user", "a"), ("user", "a"), ("user", "b")]})
