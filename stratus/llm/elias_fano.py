"""Sorted whole numbers in little more than the space their gaps need.

The low bits of each number are packed side by side.  The high bits, which
never fall, are written as a row of bits: a one for each number, a zero each
time the high bits rise by one.  The zeros point to where the numbers with
given high bits begin.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64


def encode(keys: np.ndarray) -> list[np.ndarray]:
    """Arrays that hold the sorted, distinct, unsigned ``keys``."""
    n, top = len(keys), int(keys[-1])
    width = max(0, (top // n).bit_length() - 1)
    high = (keys >> _U(width)).astype(np.int64)
    upper = np.zeros(-(-(n + int(high[-1]) + 1) // 64) * 64 + 64, np.uint8)
    upper[high + np.arange(n)] = 1
    upper = np.packbits(upper, bitorder="little").view("<u8")
    zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(upper).astype(np.int64))])
    bits = np.zeros((n, width), np.uint8)
    for b in range(width):
        bits[:, b] = (keys >> _U(b)) & _U(1)
    lower = np.packbits(np.concatenate([bits.ravel(), np.zeros(-n * width % 64 + 128, np.uint8)]), bitorder="little").view("<u8")
    return [np.array([n, width, int(high[-1])]), upper, zeros.astype(np.uint32), lower]


def _zero(upper: np.ndarray, zeros: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Position of zero number ``k`` (from 0) among the upper bits."""
    word = np.searchsorted(zeros, k.astype(np.uint32), "right") - 1
    left = (k - zeros[word]).astype(np.int64)
    bits, at = ~upper[word], np.zeros(len(k), np.int64)
    for half in (32, 16, 8, 4, 2, 1):
        here = np.bitwise_count(bits & _U((1 << half) - 1)).astype(np.int64)
        later = left >= here
        left -= here * later
        at += half * later
        bits = np.where(later, bits >> _U(half), bits)
    return word * 64 + at


def find(stored: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Place of each key among the stored ones, or -1."""
    (_, width, top), upper, zeros, lower = stored
    found = np.full(len(keys), -1)
    high = (keys >> _U(width)).astype(np.int64)
    row = np.flatnonzero((high <= top) & (high >= 0))
    high, low = high[row], keys[row] & _U((1 << int(width)) - 1)
    at = np.where(high > 0, _zero(upper, zeros, np.maximum(high - 1, 0)) - high + 1, 0)
    end = _zero(upper, zeros, high) - high
    while len(row):
        going = at < end
        row, low, at, end = row[going], low[going], at[going], end[going]
        middle = (at + end) // 2
        bit = middle * int(width)
        word, shift = bit // 64, (bit % 64).astype(np.uint64)
        value = (lower[word] >> shift) | np.where(shift > 0, lower[word + 1] << ((_U(64) - shift) % _U(64)), _U(0))
        value &= _U((1 << int(width)) - 1)
        same = value == low
        found[row[same]] = middle[same]
        at, end = np.where(value < low, middle + 1, at), np.where(value < low, end, middle)
        row, low, at, end = row[~same], low[~same], at[~same], end[~same]
    return found
