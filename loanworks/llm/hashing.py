"""Vectorised hashes of words and of word windows, for use inside tasks.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. All of these are single bytes in
UTF-8, so words are found and hashed on the encoded bytes without decoding.
Hashes are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # text hashed at a time; a longer document is its own chunk
BREAKS = np.zeros(256, dtype=bool)
BREAKS[[9, 10, 11, 12, 13, 32]] = True
ROLL_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
ROLL_INVERSE = np.uint64(pow(int(ROLL_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _keys(n: int, seed: int) -> np.ndarray:
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * ROLL_BASE)


BYTE_KEYS = _keys(256, 1)
BYTE_KEYS[BREAKS] = 0
LOWER_KEYS = BYTE_KEYS.copy()
LOWER_KEYS[65:91] = BYTE_KEYS[97:123]
_place_keys = _keys(1 << 10, 2)


def _places(n: int) -> np.ndarray:
    """At least ``n`` random factors, one for each place in a word; longer words get more of the same sequence."""
    global _place_keys
    if n > len(_place_keys):
        _place_keys = _keys(1 << int(n).bit_length(), 2)
    return _place_keys


class Words(NamedTuple):
    """Word hashes of some documents, in order; document ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def text_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as large strings in one piece, with nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.large_string()).fill_null("")


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of documents with about CHUNK_BYTES of text each."""
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
        yield at, min(to, len(texts))
        at = to


def find_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of ``texts`` (from ``text_array``), where each word starts in them, and each document's first word."""
    data, offsets = _buffers(texts)
    inside = ~BREAKS[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    return data, starts, np.searchsorted(starts, offsets)


def hash_found(data: np.ndarray, starts: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of the words that ``find_words`` found."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    terms = (LOWER_KEYS if lower else BYTE_KEYS)[data[starts[0] :]] * _places(int(lengths.max()))[place]
    return mix(np.add.reduceat(terms, starts - starts[0]))


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word of ``texts`` (from ``text_array``); ``lower`` folds A-Z to a-z first."""
    data, starts, bounds = find_words(texts)
    return Words(hash_found(data, starts, lower), bounds)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every ``width`` consecutive words, from one running sum."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    powers = np.full(len(hashes), ROLL_BASE, dtype=np.uint64)
    powers[0] = 1
    inverse = np.full(len(hashes), ROLL_INVERSE, dtype=np.uint64)
    inverse[0] = 1
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * np.cumprod(inverse), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * np.cumprod(powers)[:n])


def window_mask(bounds: np.ndarray, n_windows: int, width: int) -> np.ndarray:
    """Which of the windows over several documents lie within one document."""
    inside = np.ones(n_windows, dtype=bool)
    for k in range(1, width):
        cut = bounds[1:-1] - k
        inside[cut[(cut >= 0) & (cut < n_windows)]] = False
    return inside
