"""Word splitting and hashing of whole Arrow text columns at a time.

Tasks that go over every word of a corpus cannot afford a Python object per
word.  These helpers work on the UTF-8 bytes of a column: a 256-entry table
says which bytes belong to words and what they are folded to, word borders
come from comparing neighbouring bytes, and every word gets a 64-bit hash from
one running sum over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; temporary arrays take about 40 times that.
CHUNK_BYTES = 2_000_000


def byte_table(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """What each byte becomes inside a word; separators become 0."""
    table = np.arange(256, dtype=np.uint8)
    if fold_case:
        table[ord("A") : ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of anything but space, tab and line breaks.
SPACED = byte_table(b"\x00 \t\n\x0b\x0c\r")


class Words(NamedTuple):
    """All words of a column: row r has the words first[r] to first[r + 1]."""

    data: np.ndarray  # folded bytes
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # per row, and one more


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of about ``limit`` bytes, of whole rows, with the number of their first row."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    ends = np.cumsum(np.nan_to_num(pc.binary_length(texts).to_numpy(zero_copy_only=False)).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield at, texts.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, table: np.ndarray = SPACED, nul_in_words: bool = True) -> Words:
    """Find the words of every row; a null row has none.

    The NUL byte counts as part of a word if ``nul_in_words``.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    data = table[raw]
    inside = data != 0
    if nul_in_words:
        inside |= raw == 0
    edge = np.zeros(len(data) + 1, bool)  # rows end words
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_tables: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    n = len(words.data)
    if not _tables or len(_tables[0]) < n + 1:
        _tables[:] = [_powers(_BASE, n + 1), _powers(pow(_BASE, -1, 2**64), n + 1)]
    power, inverse = _tables
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTES[words.data] * power[:n], out=total[1:])
    return mix((total[words.end] - total[words.start]) * inverse[words.start])
