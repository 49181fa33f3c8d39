"""Hashes of words and byte windows over whole Arrow batches.

A text column is handled as one byte array with document offsets, so hashing words or windows is
a handful of numpy passes per batch instead of a Python step per word. Null texts are empty.
Words are runs of bytes outside ``[\\x20\\x09-\\x0D]``; A-Z count as a-z.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
LONG_WORD = 64
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def byte_values() -> np.ndarray:
    """A random 64-bit value per byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


@lru_cache(1)
def _folded_values() -> np.ndarray:
    """The same for words: capitals share their small letter's, white space has 0."""
    values = byte_values().copy()
    values[0x41:0x5B] = values[0x61:0x7B]
    values[SPACE] = 0
    return values


@lru_cache(2)
def _powers(bits: int, base: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each row's text starts (one entry more than rows)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a longer text makes a range of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, min(end, rows)
        row = end


def run_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of the bytes from each start up to the next; bytes of value 0 at the end don't count.

    Sums of powers modulo 2**64 are equal for some pairs of long regular words, so long ones get a digest.
    """
    values = byte_values() if values is None else values
    bits = max(20, int(len(data) - 1).bit_length())
    weighed = values[data]
    weighed *= _powers(bits, int(_BASE))[:len(data)]
    sums = np.add.reduceat(weighed, starts)
    sums *= _powers(bits, pow(int(_BASE), -1, 1 << 64))[starts]
    hashes, ends = mix(sums), np.append(starts[1:], len(data))
    for k in np.flatnonzero(ends - starts > LONG_WORD):
        word = values[data[starts[k]:ends[k]]]
        word = word[word != 0]
        if len(word) > LONG_WORD:
            hashes[k] = int.from_bytes(hashlib.blake2b(word.tobytes(), digest_size=8).digest(), "little")
    return hashes


def word_hashes(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word in reading order, and where each row's words start. ``apart``: bytes between words."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = apart[data]
    first = ~space
    first[1:] &= space[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = ~space[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return run_hashes(data, starts, np.where(apart, np.uint64(0), _folded_values())), np.searchsorted(starts, offsets)


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on."""
    out, n, base = byte_values()[data], 1, int(_BASE)
    while 2 * n <= length:
        out, n, base = out[:-n] * np.uint64(base) + out[n:], 2 * n, base * base % (1 << 64)
    rest = length - n
    return mix(out[:len(out) - rest] * np.uint64(0xD6E8FEB86659FD93) + out[rest:] if rest else out)


def sliding_min(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of the ``length`` values from each position on."""
    n = 1
    while 2 * n <= length:
        values, n = np.minimum(values[:-n], values[n:]), 2 * n
    rest = length - n
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    for begin, end in chunks(offsets):
        span = offsets[begin:end + 1]
        hashes, at = word_hashes(data[span[0]:span[-1]], span - span[0])
        n = len(hashes) - words + 1
        runs = np.zeros(max(n, 0), np.uint64)
        for k in range(words if n > 0 else 0):
            runs = runs * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + n]
        runs = mix(runs)
        for row in range(end - begin):
            a, b = at[row], at[row + 1]
            if b - a >= words:
                own = np.sort(runs[a:b - words + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                short = np.array([b - a], np.uint64)
                for h in hashes[a:b]:
                    short = mix(short ^ h)
                yield short
            else:
                yield np.zeros(0, np.uint64)
