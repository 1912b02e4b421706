"""Texts as numpy arrays: words, their hashes and their places.

A word is a maximal run without ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). All functions work on the UTF-8
bytes of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 20


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null counts as empty) and the n + 1 offsets between them."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(offsets) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """The words of many texts, in order: byte spans, text number and first word of each text."""
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE) -> Words:
    """Maximal runs of bytes that ``between`` (one flag per byte value) doesn't mark."""
    space = between[data]
    begins, finishes = ~space, ~space
    begins[1:] &= space[:-1]
    finishes[:-1] &= space[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    begins[filled] = ~space[filled]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    finishes[last] = ~space[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(starts, ends, np.searchsorted(offsets, starts, side="right") - 1,
                 np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, computed in blocks of bounded size."""
    out = np.empty(len(words.starts), np.uint64)
    begin = 0
    while begin < len(out):
        origin = words.starts[begin]
        end = max(begin + 1, int(np.searchsorted(words.ends, origin + _BLOCK, side="right")))
        span = data[origin:words.ends[end - 1]]
        powers, inverse = _power_tables(len(span))
        sums = np.zeros(len(span) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[span] * powers, out=sums[1:])
        a, b = words.starts[begin:end] - origin, words.ends[begin:end] - origin
        out[begin:end] = (sums[b] - sums[a]) * inverse[a]
        begin = end
    return mix(out)


_tables: list[np.ndarray] = []


def _power_tables(count: int) -> list[np.ndarray]:
    if count > _BLOCK:
        return [_powers(_BASE, count), _powers(_BASE_INVERSE, count)]
    if not _tables:
        _tables.extend([_powers(_BASE, _BLOCK), _powers(_BASE_INVERSE, _BLOCK)])
    return [table[:count] for table in _tables]


def counts_between(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text's bytes."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
