"""Finding benchmark passages in a corpus through a positional inverted index.

The index is partitioned by document.  Tasks cut their documents into blocks
and store for every word of a block the positions where it stands.  A passage
is looked up in a block from its rarest word: the places where that word stands
say where the passage would begin, and the lists of the other words, shifted by
their places in the passage, are intersected with these one after another.

Index files are memory-mapped.  The passages are read in batches by every task,
so neither side has to fit in memory.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.files import shared_folder
from stratus.llm.words import byte_table, chunks, hash_words, split_words
from stratus.session import materialize

#: Words are runs of digits, letters a to z and characters beyond ASCII.
_WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Places tried at once in a block; bounds memory.
_TRIED = 2_000_000


class Block(NamedTuple):
    """Positions of every word in a run of documents; the positions count through all of them."""

    doc_id: np.ndarray
    first: np.ndarray  # first position of each document, and one more
    term: np.ndarray  # sorted word hashes
    start: np.ndarray  # where each word's positions begin, and one more
    position: np.ndarray


def index_texts(doc_id: np.ndarray, texts: pa.Array) -> Block:
    words = split_words(texts, _WORDS, nul_in_words=False)
    hashes = hash_words(words)
    position = np.argsort(hashes, kind="stable")
    term, start = np.unique(hashes[position], return_index=True)
    return Block(doc_id, words.first, term, np.append(start, len(position)), position.astype(np.uint32))


def windows(texts: pa.Array, size: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Word hashes of all windows by length, with the row each is from.

    A window has ``size`` words; a shorter text is one window.
    """
    words = split_words(texts, _WORDS, nul_in_words=False)
    hashes, counts = hash_words(words), np.diff(words.first)
    found = {}
    for length in np.unique(np.minimum(counts, size)).tolist():
        if length:
            rows = np.flatnonzero(np.minimum(counts, size) == length)
            n = counts[rows] - length + 1
            row = np.repeat(rows, n)
            at = words.first[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            found[length] = hashes[at[:, None] + np.arange(length)], row
    return found


def occurrences(block: Block, sought: np.ndarray, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Where the word sequences ``sought`` (one a row) occur within a document.

    Yields the row, the position of its first word, and whether the match is
    exact; otherwise words stand up to ``slack`` places from where they should.
    """
    words, length = len(block.position), sought.shape[1]
    if not words:
        return
    rank = np.minimum(np.searchsorted(block.term, sought), len(block.term) - 1)
    whole = np.flatnonzero((block.term[rank] == sought).all(1))
    rank = rank[whole]
    often = block.start[rank + 1].astype(np.int64) - block.start[rank]
    rare = np.argsort(often, axis=1, kind="stable")
    fewest = np.take_along_axis(often, rare[:, :1], 1)[:, 0]
    stretch = words + 2 * slack + length  # positions of one word never reach those of the next
    postings = np.repeat(np.arange(len(block.term)), np.diff(block.start)) * stretch + block.position + slack

    groups = np.cumsum(fewest) // _TRIED
    for group in np.unique(groups):
        rows = np.flatnonzero(groups == group)
        n = fewest[rows]
        row = np.repeat(rows, n)
        first = block.start[rank[rows, rare[rows, 0]]].astype(np.int64)
        step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        at = block.position[np.repeat(first, n) + step].astype(np.int64) - rare[row, 0]
        doc = np.searchsorted(block.first, np.maximum(at, 0), "right")
        inside = (at >= 0) & (at + length <= block.first[np.minimum(doc, len(block.first) - 1)])
        row, at = row[inside], at[inside]
        exact = np.ones(len(row), bool)
        for k in range(1, length):
            place = rare[row, k]
            wanted = rank[row, place] * stretch + at + place + slack
            there = postings[np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)] == wanted
            near = there
            if slack:
                next_one = postings[np.minimum(np.searchsorted(postings, wanted - slack), len(postings) - 1)]
                near = (next_one >= wanted - slack) & (next_one <= wanted + slack)
            row, at, exact = row[near], at[near], (exact & there)[near]
        yield whole[row], at, exact


class _Matches:
    """What was found so far in one block."""

    def __init__(self, block: Block):
        self.block, self.edge = block, np.zeros(len(block.position) + 1, np.int64)
        self.items: dict[int, set[str]] = {}
        self.near: dict[int, set[str]] = {}

    def look_up(self, by_length: dict[int, tuple[np.ndarray, np.ndarray]], names: list[str], slack: int) -> None:
        for length, (sought, item) in by_length.items():
            for row, at, exact in occurrences(self.block, sought, slack):
                np.add.at(self.edge, at[exact], 1)
                np.add.at(self.edge, at[exact] + length, -1)
                doc = np.searchsorted(self.block.first, at, "right") - 1
                for found, which in ((self.items, exact), (self.near, slice(None))):
                    pairs = np.unique(np.stack([doc[which], item[row[which]]]), axis=1)
                    for d, i in pairs.T.tolist():
                        found.setdefault(d, set()).add(names[i])

    def result(self) -> pa.RecordBatch:
        hits = np.concatenate([[0], np.cumsum(np.cumsum(self.edge[:-1]) > 0)])
        n_hit = np.diff(hits[self.block.first])
        items = [sorted(self.items.get(d, ())) for d in range(len(n_hit))]
        return pa.record_batch({
            "doc_id": pa.array(self.block.doc_id),
            "n_words": np.diff(self.block.first),
            "n_hit": n_hit,
            "n_items": pa.array([len(x) for x in items], pa.int64()),
            "items_sha256": [hashlib.sha256(",".join(x).encode()).hexdigest() for x in items],
            "contaminated": n_hit > 0,
            "n_near_items": pa.array([len(self.near.get(d, ())) for d in range(len(items))], pa.int64()),
        })


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Index all words of ``docs`` (doc_id, text) in files below ``folder``; returns their paths, a row each."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = shared_folder(folder)
        path = f"{root}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.arrow"
        writer = None
        for batch in batches:
            for at, texts in chunks(batch.column(1)):
                block = index_texts(batch.column(0).slice(at, len(texts)), texts)
                row = pa.record_batch([pa.array([x]) if isinstance(x, np.ndarray) else pa.ListArray.from_arrays([0, len(x)], x) for x in block], names=Block._fields)
                if writer is None:
                    store.create_dir(root, recursive=True)
                    sink = store.open_output_stream(path)
                    writer = pa.ipc.new_file(sink, row.schema)
                writer.write_batch(row)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.record_batch({"path": [path]})

    return materialize(docs.select("doc_id", "text").mapInArrow(build, "path string"))


def find_passages(index: DataFrame, folder: str, benchmark: DataFrame, window: int = 10, slack: int = 2) -> DataFrame:
    """Look up every ``window`` words of ``benchmark`` (item_id, text) in the files of ``build_index``.

    Returns a row per indexed document: doc_id, n_words, n_hit (words inside a
    passage that occurs exactly), n_items (items with such a passage),
    items_sha256 (of their ids), contaminated, and n_near_items (items with a
    passage whose words may each stand up to ``slack`` places off).  Items
    shorter than a window are looked up whole.  Null and blank texts on either
    side match nothing; an item without an id goes by the empty id, and rows
    repeated under one id count as one item.
    """
    sought = f"{folder}/passages"
    benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").write.parquet(sought)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = shared_folder(sought)
        for file in (p for b in batches for p in b.column(0).to_pylist()):
            with store.open_input_file(file) as source:
                stored = pa.ipc.open_file(source)
                rows = [stored.get_batch(i) for i in range(stored.num_record_batches)]
                blocks = [Block(*(c.flatten() if k == 0 else c.flatten().to_numpy() for k, c in enumerate(r.columns))) for r in rows]
                matches = [_Matches(block) for block in blocks]
                for items in ds.dataset(path, filesystem=store, format="parquet").to_batches():
                    if items.num_rows:
                        by_length, names = windows(items["text"], window), items["item_id"].to_pylist()
                        for found in matches:
                            found.look_up(by_length, names, slack)
                for found in matches:
                    yield found.result()

    kinds = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, n_near_items long"
    return index.repartition(max(1, index.count()), "path").mapInArrow(find, kinds)
