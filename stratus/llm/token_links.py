"""Which tokens of two tokenizers stand for each other, by where they meet in texts.

Both tokenizers cut a text into tokens.  Places where tokens of both end cut it
into groups, and all tokens of one group are linked to each other.

What a pair of tokens shares is held in bitmaps of documents: a document is in
plane k of a pair if bit k of its number of links is set.  The union of a pair's
planes is the set of its documents.  Documents are dealt to blocks of up to
65,536, and a plane of a block lists its documents, or has a bit for each of
them where that is shorter.  Blocks hold different documents, so the sizes of a
pair's unions add up to its count in the corpus.  The counts then go back along
the bitmaps to the documents.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.byte_pairs import BytePairs, batches, gather, phrases, ragged
from stratus.llm.files import stored

#: Documents in a block at most, and bytes of a plane that has a bit for each.
BLOCK = 1 << 16
_DENSE = BLOCK // 8
#: Postings that a block gathers before it is closed, and phrases remembered; both bound a task's memory.
_POSTINGS = 1_000_000
_REMEMBERED = 120_000


def sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` in order with the sum of their ``weights``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else weights[:0]


def pack(counts: np.ndarray, docs: np.ndarray) -> pa.Array:
    """Sets of document places as bytes; set i has the next ``counts[i]`` of ``docs``, which rise within a set."""
    size = np.where(counts * 2 >= _DENSE, _DENSE, counts * 2)
    parts, ends, done = [], np.cumsum(counts), 0
    for i in np.flatnonzero(size == _DENSE):
        bits = np.zeros(BLOCK, np.uint8)
        bits[docs[ends[i] - counts[i] : ends[i]]] = 1
        parts += [docs[done : ends[i] - counts[i]].astype("<u2").tobytes(), np.packbits(bits).tobytes()]
        done = ends[i]
    parts.append(docs[done:].astype("<u2").tobytes())
    offsets = np.append(0, np.cumsum(size)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(parts))])


def unpack(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each member of the sets made by ``pack``: the number of its set, and its place."""
    offsets = np.frombuffer(sets.buffers()[1], np.int32)[sets.offset : sets.offset + len(sets) + 1].astype(np.int64)
    data = np.frombuffer(sets.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    size, offsets = np.diff(offsets), offsets - offsets[0]
    dense = size == _DENSE
    which = [np.repeat(np.flatnonzero(~dense), size[~dense] // 2)]
    place = [data[np.repeat(~dense, size)].view("<u2").astype(np.int64)]
    for i in np.flatnonzero(dense):
        place.append(np.flatnonzero(np.unpackbits(data[offsets[i] : offsets[i + 1]])))
        which.append(np.full(len(place[-1]), i))
    return np.concatenate(which), np.concatenate(place)


class Links:
    """Finds groups and links; a phrase that returns is looked at once.

    No token of either tokenizer goes on over a space that begins a word, so
    both end before it and groups never reach from one phrase into the next.
    """

    def __init__(self, byte_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._a = BytePairs(byte_json, marks_as_text=True)
        self._b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the piece model has pieces that go on over a space")
        byte = re.compile(r"<0x([0-9A-F]{2})>").fullmatch
        self._bytes, self._start = ragged([
            bytes([int(byte(p)[1], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ])
        self._space = self._b.piece_to_id("▁")
        ids = range(max(len(self._a.start), len(pieces)))
        # The decimal text of every id, followed by each mark that may come after it.
        self._text, self._text_start = ragged([f"{i}{mark}".encode() for i in ids for mark in ",|;"])
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        #: Per phrase: both numbers of tokens, of groups, of links, and whether their bytes differ.
        self.facts = np.zeros((0, 5), np.int64)
        self.pairs, self.pairs_start = np.zeros((0, 2), np.int64), np.zeros(1, np.int64)
        self.text, self.text_start = np.zeros(0, np.uint8), np.zeros(1, np.int64)

    def slots(self, cut: list[str]) -> np.ndarray:
        """Numbers of the phrases ``cut`` in this object's tables."""
        if len(self._known) > _REMEMBERED:
            self._forget()
        if new := list(set(cut).difference(self._known)):
            self._learn(new)
        return np.fromiter(map(self._known.__getitem__, cut), np.int64, len(cut))

    def _learn(self, new: list[str]) -> None:
        a, a_end = self._a.phrase_ids(new)
        lists = self._b.encode([phrase[1:] for phrase in new], num_threads=1)
        lists = [[self._space] if phrase == " " else ids for phrase, ids in zip(new, lists)]
        b = np.fromiter((i for ids in lists for i in ids), np.int64)
        n_a, n_b = np.diff(np.append(0, a_end)), np.array([len(ids) for ids in lists])
        row_a, row_b = np.repeat(np.arange(len(new)), n_a), np.repeat(np.arange(len(new)), n_b)
        agree = self._agree(len(new), a, row_a, b, row_b)
        a, row_a, b, row_b = a[agree[row_a]], row_a[agree[row_a]], b[agree[row_b]], row_b[agree[row_b]]
        end_a = np.cumsum(np.diff(self._a.start)[a])
        end_b = np.cumsum(np.diff(self._start)[b])
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        row = row_a[np.searchsorted(end_a, cuts)]

        # All pairs of the different tokens of each group; what repeats in it multiplies.
        width = len(self._text_start)
        key_a, times_a = sums(group_a * width + a, np.ones(len(a), np.int64))
        key_b, times_b = sums(group_b * width + b, np.ones(len(b), np.int64))
        first_b = np.searchsorted(key_b // width, np.arange(len(cuts) + 1))
        at, partners = gather(np.arange(len(key_b)), first_b, key_a // width)
        group = np.repeat(key_a // width, partners)
        pair = np.repeat(key_a % width, partners) << 20 | key_b[at] % width
        times = np.repeat(times_a, partners) * times_b[at]

        # The groups as text: both sides' ids in order, each with the mark that follows it.
        side = np.append(group_a * 2, group_b * 2 + 1)
        order = np.argsort(side, kind="stable")
        last = np.append(side[order][1:] != side[order][:-1], True)[: len(order)]
        mark = np.where(last, 1 + side[order] % 2, 0)
        text, size = gather(self._text, self._text_start, np.append(a, b)[order] * 3 + mark)
        letters = np.bincount(np.append(row_a, row_b)[order], size, len(new)).astype(np.int64)

        n_links = np.bincount(row[group], times, len(new)).astype(np.int64)
        facts = np.stack([n_a, n_b, np.bincount(row, minlength=len(new)), n_links, ~agree], 1)
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
        self.facts = np.concatenate([self.facts, facts])
        self.pairs = np.concatenate([self.pairs, np.stack([pair, times], 1)])
        self.pairs_start = np.append(self.pairs_start, self.pairs_start[-1] + np.cumsum(np.bincount(row[group], minlength=len(new))))
        self.text = np.concatenate([self.text, text])
        self.text_start = np.append(self.text_start, self.text_start[-1] + np.cumsum(letters))

    def _agree(self, n: int, a: np.ndarray, row_a: np.ndarray, b: np.ndarray, row_b: np.ndarray) -> np.ndarray:
        """For each phrase whether the tokens of both sides have the same bytes."""
        bytes_a, size_a = gather(self._a.bytes, self._a.start, a)
        bytes_b, size_b = gather(self._bytes, self._start, b)
        row_a, row_b = np.repeat(row_a, size_a), np.repeat(row_b, size_b)
        agree = np.bincount(row_a, minlength=n) == np.bincount(row_b, minlength=n)
        left, right = agree[row_a], agree[row_b]
        agree[row_a[left][bytes_a[left] != bytes_b[right]]] = False
        return agree


@lru_cache(maxsize=1)
def linker(byte_json: str, piece_model: bytes) -> Links:
    """The ``Links`` of this process, which keeps the phrases it knows from one task to the next."""
    return Links(byte_json, piece_model)


class Block:
    """Documents of one block, and the postings of their pairs."""

    def __init__(self) -> None:
        self.name = uuid.uuid4().hex
        self.ids: list = []
        self.facts: list[np.ndarray] = []
        self.texts: list[list[bytes]] = []
        self.found: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, known: Links, ids: list, texts: list[str], continues: bool) -> None:
        """Add documents; the first text goes on with the last document if it ``continues`` it."""
        cut = [phrases(text) for text in texts]
        slots = known.slots(list(chain.from_iterable(cut)))
        first = len(self.ids) - continues
        row = np.repeat(np.arange(len(cut)), [len(found) for found in cut])
        facts = np.stack([np.bincount(row, column, len(cut)) for column in known.facts[slots].T], 1).astype(np.int64)
        pairs, size = gather(known.pairs, known.pairs_start, slots)
        self.found.append(sums(pairs[:, 0] << 16 | np.repeat(first + row, size), pairs[:, 1]))
        self.size += len(self.found[-1][0])
        text, size = gather(known.text, known.text_start, slots)
        ends = np.cumsum(np.bincount(row, size, len(cut))).astype(np.int64)
        parts = [text[a:b].tobytes() for a, b in zip(np.append(0, ends), ends)]
        if continues:
            self.facts[-1] = self.facts[-1] + facts[0]
            self.texts[-1].append(parts[0])
        self.ids += ids[continues:]
        self.facts += list(facts[continues:])
        self.texts += [[part] for part in parts[continues:]]

    def rows(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """The postings, and then the documents.  A document whose tokens disagree has no tokens."""
        facts = np.array(self.facts)
        void = facts[:, 4] > 0
        keys, times = sums(*map(np.concatenate, zip(*self.found)))
        good = ~void[keys & BLOCK - 1]
        yield _batch(schema, {"block": self.name} | _postings(keys[good], times[good]))
        texts = [b"" if bad else b"".join(parts)[:-1] for bad, parts in zip(void, self.texts)]
        counts = np.where(void[:, None], 0, facts).T
        names = ["n_a", "n_b", "n_groups", "n_links"]
        columns = {"place": np.arange(len(void)), "doc_id": self.ids, "groups": pa.array(texts, pa.binary()).cast(pa.string())}
        yield _batch(schema, {"block": self.name} | columns | dict(zip(names, counts)))


def _postings(keys: np.ndarray, times: np.ndarray) -> dict:
    """Columns of a block's postings; ``keys`` are pairs and places in order, linked ``times``."""
    pair, row, n_docs = np.unique(keys >> 16, return_inverse=True, return_counts=True)
    planes = np.zeros(len(pair), np.int64)
    np.maximum.at(planes, row, np.frexp(times.astype(float))[1])
    first = np.append(0, np.cumsum(planes))
    members = [np.flatnonzero(times >> k & 1) for k in range(int(planes.max(initial=1)))]
    slot = np.concatenate([first[row[member]] + k for k, member in enumerate(members)])
    places = np.concatenate([keys[member] & BLOCK - 1 for member in members])
    sets = pack(np.bincount(slot, minlength=first[-1]), places[np.argsort(slot, kind="stable")])
    planes = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), sets)
    return {"a": pair >> 20, "b": pair & (1 << 20) - 1, "n_docs": n_docs, "planes": planes}


def _batch(schema: pa.Schema, columns: dict) -> pa.RecordBatch:
    """A batch of ``columns``; a text stands in every row, and columns left out are null."""
    rows = max(len(c) for c in columns.values() if not isinstance(c, str))
    full = {name: [c] * rows if isinstance(c, str) else c for name, c in columns.items()}
    arrays = [pa.array(full[f.name], f.type) if f.name in full else pa.nulls(rows, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _index_task(byte_json: str, piece_model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, block, schema = linker(byte_json, piece_model), Block(), None
        for table in tables:
            schema = pa.schema([
                ("block", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("n_docs", pa.int32()),
                ("planes", pa.list_(pa.binary())), ("place", pa.int32()), ("doc_id", table.schema.field("doc_id").type),
                ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
            ])
            ids, last = table.column("doc_id").to_pylist(), None
            for batch in batches([" " + text if text else "" for text in table.column("text").to_pylist()]):
                rows, texts = zip(*batch)
                continues = rows[0] == last
                if not continues and block.ids and (block.size > _POSTINGS or len(block.ids) + len(rows) > BLOCK):
                    yield from block.rows(schema)
                    block = Block()
                block.add(known, [ids[row] for row in rows], texts, continues)
                last = rows[-1]
        if block.ids:
            yield from block.rows(schema)

    return run


def _score_block(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bring the counts of pairs to the documents of one block."""
    scores = np.zeros((BLOCK, 2), np.int64)
    name = None
    for part in parts:
        name = part.column("block")[0]
        planes = part.column("planes")
        ends = np.append(0, np.cumsum(planes.value_lengths().to_numpy()))
        which, place = unpack(planes.flatten())
        row = np.searchsorted(ends, which, "right") - 1
        links = 1 << which - ends[row]
        best = part.column("best").to_numpy(zero_copy_only=False)
        count = part.column("count").to_numpy()
        for column, values in enumerate((links * best[row], links * count[row])):
            scores[:, column] += np.bincount(place, values, BLOCK).astype(np.int64)
    place = np.flatnonzero(scores[:, 1])
    columns = [pa.array([name.as_py()] * len(place), pa.string()), place.astype(np.int32), *scores[place].T.copy()]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["block", "place", "n_best", "count_sum"])


def link_tokens(docs: DataFrame, byte_json: str, piece_model: bytes, keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Groups of every text of ``docs`` (doc_id, text, ...), and how usual its links are in all of ``docs``.

    Tokens a are those of the byte-level tokenizer ``byte_json``, tokens b those
    of the SentencePiece model ``piece_model``; both encode a space and the text.
    Returns a row for each row of ``docs``:

    * n_a, n_b, n_groups, n_links: numbers of tokens, of groups, and of pairs of tokens within groups;
    * groups: ``keep`` applied to the ids by group, such as ``12,7|9;4|5,6``;
    * count_sum: sum over links of the number of documents that have the same two tokens linked;
    * n_best: links whose number is the highest that their token a has with any token b.

    Null and empty texts, and texts that b's tokens don't spell exactly, have no
    tokens, zeros, and empty ``groups``.  Repeated rows count as documents of
    their own.  Other columns of ``docs`` are ignored.
    """
    id_type = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    schema = (
        f"block string, a int, b int, n_docs int, planes array<binary>, place int, doc_id {id_type}, "
        "n_a long, n_b long, n_groups long, n_links long, groups string"
    )
    found = docs.select("doc_id", "text").mapInArrow(_index_task(byte_json, piece_model), schema)
    index = stored(found.withColumn("groups", keep(F.col("groups"))), "token-links")
    postings = index.where("place IS NULL").select("block", "a", "b", "planes", "n_docs")
    counts = postings.groupBy("a", "b").agg(F.sum("n_docs").alias("count"))
    best = F.col("count") == F.max("count").over(Window.partitionBy("a"))
    rated = postings.drop("n_docs").join(counts.withColumn("best", best), ["a", "b"])
    scores = rated.select("block", "planes", "count", "best").groupBy("block").applyInArrow(
        _score_block, "block string, place int, n_best long, count_sum long"
    )
    described = index.where("place IS NOT NULL").drop("a", "b", "n_docs", "planes")
    return described.join(scores, ["block", "place"], "left").na.fill(0, ["n_best", "count_sum"]).drop("block", "place")
