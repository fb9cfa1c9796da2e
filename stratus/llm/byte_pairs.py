"""Byte-level byte-pair encoding, and back, for whole text columns.

Merging works on many words at a time.  The symbols of all words lie in one flat
array.  In each round every pair of neighbours is looked up by binary search
among the sorted pairs that may merge, each word merges its pair of lowest rank
wherever it stands, and words without such a pair are done.

A space before a letter, digit or mark always begins a new word.  Texts are cut
there into phrases, and a phrase that returns is merged only once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are split into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Spaces at which a text can't simply be cut, and the character that marks cuts.
_UNSURE = re.compile(r" (?!\S)|\0")
_CUT = re.compile(r"(?<=[^ ])(?= [^\s\x1c-\x1f])")
#: Characters worked on at once, and phrases whose ids are remembered; both bound a task's memory.
_CHARS = 1_000_000
_REMEMBERED = 120_000


def phrases(text: str) -> list[str]:
    """Cut ``text`` before single spaces that begin a word; joined, the phrases are the text."""
    if _UNSURE.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").split("\0")


def batches(texts: list[str]) -> Iterator[list[tuple[int, str]]]:
    """``texts`` with their row numbers, in lists of about ``_CHARS`` characters.

    Longer texts come in pieces, cut between phrases.
    """
    batch, size = [], 0
    for row, text in enumerate(texts):
        at = 0
        while len(text) - at > _CHARS and (cut := _CUT.search(text, at + _CHARS)):
            yield [*batch, (row, text[at : cut.start()])]
            batch, size, at = [], 0, cut.start()
        batch.append((row, text[at:]))
        size += len(text) - at + 20  # keeps the number of short texts bounded too
        if size > _CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def gather(table: np.ndarray, start: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``which`` of a ragged table one after another, and the length of each.

    Row r is ``table[start[r]:start[r + 1]]``.
    """
    size = start[which + 1] - start[which]
    end = np.cumsum(size)
    total = int(end[-1]) if len(end) else 0
    return table[np.repeat(start[which] - end + size, size) + np.arange(total)], size


def ragged(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of ``rows`` in one array, and where each row begins."""
    start = np.zeros(len(rows) + 1, np.int64)
    np.cumsum([len(row) for row in rows], out=start[1:])
    return np.frombuffer(b"".join(rows), np.uint8), start


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else one from U+0100 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(prints)]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def token_bytes(tokenizer_json: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all tokens one after another, by id, and where each token begins."""
    stored = json.loads(tokenizer_json)
    letters = byte_letters()
    content = {i: bytes(letters[c] for c in token) for token, i in stored["model"]["vocab"].items()}
    content |= {token["id"]: token["content"].encode() for token in stored["added_tokens"]}
    return ragged([content.get(i, b"") for i in range(max(content) + 1)])


def decode(ids: np.ndarray, tokenizer_json: str) -> str:
    """Text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
    return gather(*token_bytes(tokenizer_json), ids)[0].tobytes().decode("utf-8", "replace")


class BytePairs:
    """Encodes with the vocabulary of a byte-level tokenizer file.

    ``marks_as_text`` encodes the strings of added tokens in texts as any other
    text; otherwise they become their own ids.
    """

    def __init__(self, tokenizer_json: str, marks_as_text: bool = False):
        stored = json.loads(tokenizer_json)
        vocabulary = stored["model"]["vocab"]
        added = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self.bytes, self.start = token_bytes(tokenizer_json)
        self.first = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.first[byte] = vocabulary[letter]
        self._span = len(self.start)
        merges = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        pairs = np.array([vocabulary[a] * self._span + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self._pairs, self._rank = pairs[order], order
        self._merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self._marks = {} if marks_as_text else added
        self._mark = re.compile("(" + "|".join(map(re.escape, self._marks)) + ")") if self._marks else None
        self._forget()

    def _forget(self) -> None:
        self._known = {mark: slot for slot, mark in enumerate(self._marks)}
        self._ids = np.array(list(self._marks.values()), np.int32)
        self._ids_start = np.arange(len(self._marks) + 1, dtype=np.int64)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words``, one word after another, and how many each word has."""
        flat, start = ragged(words)
        symbol, word = self.first[flat], np.repeat(np.arange(len(words)), np.diff(start))
        never = len(self._rank)
        done = []
        while len(symbol):
            pair = symbol[:-1] * self._span + symbol[1:]
            at = np.minimum(np.searchsorted(self._pairs, pair), never - 1)
            found = (self._pairs[at] == pair) & (word[:-1] == word[1:])
            rank = np.append(np.where(found, self._rank[at], never), never)
            border = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(border, len(word)))
            lowest = np.minimum.reduceat(rank, border)
            active = np.repeat(lowest < never, size)
            done.append((word[~active], symbol[~active]))
            hit = (rank == np.repeat(lowest, size)) & active
            # In a run such as aaaa the pairs overlap; every second one merges.
            places = np.arange(len(hit))
            since = places - np.maximum.accumulate(np.where(hit, -1, places))
            hit &= since % 2 == 1
            symbol[hit] = self._merged[rank[hit]]
            stays = active & ~np.append(False, hit[:-1])
            symbol, word = symbol[stays], word[stays]
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        word, symbol = (np.concatenate(parts) for parts in zip(*done))
        return symbol[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def phrase_ids(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of phrases one after another, and where each phrase's ids end."""
        split = [WORDS.findall(phrase) for phrase in new]
        words = dict.fromkeys(chain.from_iterable(split))
        merged, sizes = self.merge([word.encode("utf-8", "replace") for word in words])
        place = dict(zip(words, range(len(words))))
        which = np.fromiter(map(place.__getitem__, chain.from_iterable(split)), np.int64)
        ids, sizes = gather(merged, np.append(0, np.cumsum(sizes)), which)
        return ids, np.append(0, np.cumsum(sizes))[np.cumsum([len(words) for words in split])]

    def _learn(self, new: list[str]) -> None:
        ids, ends = self.phrase_ids(new)
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
        self._ids_start = np.concatenate([self._ids_start, self._ids_start[-1] + ends])
        self._ids = np.concatenate([self._ids, ids.astype(np.int32)])

    def _phrases(self, text: str) -> list[str]:
        parts = self._mark.split(text) if self._mark else [text]
        return [phrase for part in parts for phrase in ([part] if part in self._marks else phrases(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts``, one text after another, and how many each text has."""
        found, counts = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        for batch in batches(texts):
            cut = [self._phrases(piece) for _, piece in batch]
            flat = list(chain.from_iterable(cut))
            if len(self._known) > _REMEMBERED:
                self._forget()
            if new := list(set(flat).difference(self._known)):
                self._learn(new)
            ids, sizes = gather(self._ids, self._ids_start, np.fromiter(map(self._known.__getitem__, flat), np.int64, len(flat)))
            ends = np.append(0, np.cumsum(sizes))[np.cumsum([0, *map(len, cut)])]
            np.add.at(counts, [row for row, _ in batch], np.diff(ends))
            found.append(ids)
        return np.concatenate(found), counts


@lru_cache(maxsize=2)
def codec(tokenizer_json: str, marks_as_text: bool = False) -> BytePairs:
    """The codec of this process, which keeps the phrases it knows from one task to the next."""
    return BytePairs(tokenizer_json, marks_as_text)


def token_ids(text: Column, tokenizer_json: str, marks_as_text: bool = False) -> Column:
    """Token ids of a text column as an array; none for null and empty texts."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, counts = codec(tokenizer_json, marks_as_text).encode(texts.to_pylist())
        ends = np.append(0, np.cumsum(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))

    # Else the planner would encode once more for every use of the ids.
    return encode.asNondeterministic()(F.coalesce(text, F.lit("")))


def token_text(ids: Column, tokenizer_json: str) -> Column:
    """Text of an array column of token ids; null for a null array."""

    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        flat = arrays.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(np.nan_to_num(arrays.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
        starts = np.append(0, ends[:-1])
        valid = arrays.is_valid().to_pylist()
        return pa.array([decode(flat[a:b], tokenizer_json) if ok else None for a, b, ok in zip(starts, ends, valid)], pa.string())

    return texts(ids)
