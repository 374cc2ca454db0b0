"""Hashed words of whole texts, computed column-wise on Arrow buffers.

A word is a run of letters and digits (every non-ASCII character counts as a letter),
in lower case.  Punctuation, symbols and white space only separate words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_powers: dict[str, np.ndarray] = {}


@dataclass
class Words:
    """The words of several texts, one after another."""

    hashes: np.ndarray  # uint64 per word
    offsets: np.ndarray  # words before each text, with the total at the end
    first_row: int  # index of the first text in its batch

    def __len__(self) -> int:
        return len(self.offsets) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words that start at each place, as far as there are so many."""
    n = max(0, len(hashes) - length + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(length):
        runs = mix(runs + hashes[k : k + n])
    return runs


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, 2 * SLICE_BYTES), base, np.uint64)
        table[0] = 1
        _powers[name] = table = np.multiply.accumulate(table)
    return table


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a column of texts, each of about ``size`` bytes or one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield at, texts.slice(at, to - at)
        at = to


def hashed_words(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Words]:
    """Hash the words of every text, about ``size`` bytes at a time; null texts have none."""
    for first, part in slices(texts, size):
        lowered = pc.utf8_lower(pc.fill_null(part.cast(pa.large_string()), ""))
        ended = pc.binary_join_element_wise(lowered, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
        if isinstance(ended, pa.ChunkedArray):
            ended = ended.combine_chunks()
        bounds = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
        data = np.frombuffer(ended.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        inside = np.zeros(len(data) + 1, bool)
        inside[1:] = _IS_WORD[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * _power_table("up", _BASE, len(data))[: len(data)], out=sums[1:])
        raw = (sums[ends] - sums[starts]) * _power_table("down", _INVERSE, len(data))[starts]
        yield Words(mix(raw), np.searchsorted(starts, bounds - bounds[0]), first)


def words_of(text: str) -> np.ndarray:
    """The hashed words of one text."""
    return next(hashed_words(pa.array([text]))).hashes
