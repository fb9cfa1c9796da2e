"""Fast encoding of whole text columns with a public tokenizer file."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from stratus.llm.words import byte_table, chunks, hash_words, split_words

_WHITE = byte_table(b" \t\n\x0b\x0c\r", fold_case=False)
#: Distinct words whose ids are remembered at a time; bounds a task's memory.
_REMEMBERED = 500_000


def read_tokenizer(path: str) -> str:
    """Contents of a tokenizer file, to hand to tasks that may not see the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes texts without special tokens.

    Where the tokenizer drops white space and so encodes every word on its own,
    each distinct word is encoded once and its ids are reused; the ids are the
    same as for the whole text.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self.vocabulary = self._tokenizer.get_vocab_size()
        self.by_word = self._ids([" a  b\n"])[0] == sum(self._ids(["a", "b"]), [])
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self._slot: dict[int, int] = {}
        self._flat = np.zeros(0, np.uint32)
        self._start = np.zeros(1, np.int64)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        ids = self._ids(words)
        self._slot.update(zip(hashes, range(len(self._slot), len(self._slot) + len(hashes))))
        self._flat = np.concatenate([self._flat, np.array(sum_lists(ids), np.uint32)])
        self._start = np.concatenate([self._start, self._start[-1] + np.cumsum([len(x) for x in ids])])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in row order, and how many each row has; null rows have none."""
        parts, counts = [], []
        for _, chunk in chunks(texts):
            ids, n = (self._by_word if self.by_word else self._whole)(chunk)
            parts.append(ids)
            counts.append(n)
        return np.concatenate(parts or [np.zeros(0, np.uint32)]), np.concatenate(counts or [np.zeros(0, np.int64)])

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self._ids([t or "" for t in texts.to_pylist()])
        return np.array(sum_lists(ids), np.uint32), np.array([len(x) for x in ids], np.int64)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._slot) > _REMEMBERED:
            self._forget()
        words = split_words(texts, _WHITE)
        which, hashes = pd.factorize(hash_words(words))
        known = hashes.tolist()
        slots = np.array([self._slot.get(h, -1) for h in known], np.int64)
        new = np.flatnonzero(slots < 0)
        if len(new):
            example = np.zeros(len(known), np.int64)
            example[which] = np.arange(len(which))
            at = example[new]
            raw = words.data.tobytes()
            found = [raw[s:e].decode("utf-8", "replace") for s, e in zip(words.start[at].tolist(), words.end[at].tolist())]
            slots[new] = np.arange(len(self._slot), len(self._slot) + len(new))
            self._learn([known[i] for i in new.tolist()], found)
        slot = slots[which]
        start, size = self._start[slot], self._start[slot + 1] - self._start[slot]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self._flat[np.repeat(start - total[:-1], size) + np.arange(total[-1])]
        return ids, np.diff(total[words.first])


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this process, which keeps the words it knows from one task to the next."""
    return TextEncoder(tokenizer_json)


def sum_lists(lists: list[list[int]]) -> list[int]:
    return [x for part in lists for x in part]
