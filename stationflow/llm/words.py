"""Words of whole Arrow columns at once: spans, 64-bit hashes and hashes of word runs.

A word is a run of characters other than ASCII white space. Hashes depend on
a word's bytes alone, so they agree between batches, tasks and runs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
#: Bytes hashed at a time; bounds the working arrays, not the result.
_CHUNK = 1 << 20


class Words(NamedTuple):
    """Words of a column: byte spans, and where each row's words begin (one more entry than rows)."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows end to end, and each row's offset; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    size = int(offsets[-1]) if len(offsets) else 0
    data = np.frombuffer(data, np.uint8)[int(offsets[0]):size] if data is not None and size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(column: pa.Array, apart: np.ndarray = _IS_SPACE) -> Words:
    """Words of each row; ``apart`` says for each byte value whether it parts words."""
    data, offsets = text_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, np.zeros(len(offsets), np.int64))
    inside = ~apart[data]
    opens, closes = np.ones(len(data), bool), np.ones(len(data), bool)
    opens[1:] = ~inside[:-1]
    closes[:-1] = ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = True
    closes[edges - 1] = True
    starts = np.flatnonzero(inside & opens)
    ends = np.flatnonzero(inside & closes) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def lowered(words: Words) -> Words:
    """The same words with A-Z in lower case."""
    return words._replace(data=_LOWER[words.data])


_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < size:
        def table(base: int) -> np.ndarray:
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            return np.cumprod(factors)

        _powers = table(_BASE), table(pow(_BASE, -1, 2**64))
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly; a bijection."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, from prefix sums of a polynomial over the bytes."""
    out = np.empty(len(words.starts), np.uint64)
    at = 0
    while at < len(out):
        base = words.starts[at]
        until = max(at + 1, int(np.searchsorted(words.ends, base + _CHUNK, "right")))
        size = int(words.ends[until - 1] - base)
        up, down = _power_tables(max(size + 1, _CHUNK + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[words.data[base:base + size]] * up[:size], out=sums[1:])
        start, end = words.starts[at:until] - base, words.ends[at:until] - base
        out[at:until] = (sums[end] - sums[start]) * down[start]
        at = until
    return mixed(out)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words; row edges are not looked at."""
    count = max(0, len(hashes) - length + 1)
    out = np.zeros(count, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + hashes[k:k + count]
    return mixed(out)
