"""Word and word-window hashes of whole Arrow text columns, computed with numpy.

Texts are UTF-8, and every word rule used here treats all non-ASCII characters
alike, so words can be found and hashed byte by byte.  A word's hash is a
polynomial over its bytes; prefix sums give every word of a slice of texts at
once, without a Python object per word.  Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 18
PIECE_ROWS = 1_000
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
#: Gives a second, independent hash of a run of words.
CHECK_STEP = 0xA0761D6478BD642F


def in_pieces(function: Callable[[pa.Array], pa.Array], returns: str, column: str | Column) -> Column:
    """Apply a function of Arrow arrays to a column, a thousand rows at a time.

    Spark's own batches hold more texts, and as much of every result.  Workers outlive their
    tasks, so what Arrow keeps for later use is given back after each batch."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for at in range(0, len(batch), PIECE_ROWS):
                yield function(batch.slice(at, PIECE_ROWS))
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(run, returns)(column)


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and what value each counts with."""
    inside: np.ndarray
    value: np.ndarray


def _rule(separators: list[int], fold_case: bool) -> WordRule:
    inside = np.ones(256, bool)
    inside[separators] = False
    value = mixed(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        value[65:91] = value[97:123]
    return WordRule(inside, value)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACES = [0x20, *range(0x09, 0x0E)]
#: Words are what stands between ASCII white space.
SPACED = _rule(_SPACES, fold_case=False)
SPACED_ANY_CASE = _rule(_SPACES, fold_case=True)
#: Words are ASCII letters and digits and all other characters beyond ASCII.
ALPHANUMERIC_ANY_CASE = _rule([b for b in range(128) if not chr(b).isalnum()], fold_case=True)


@lru_cache(maxsize=3)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(base, -1, 1 << 64)
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64)]))
                 for b in (base, inverse))


def _powers_to(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, 1 << max(19, int(size).bit_length()))


@dataclass(frozen=True)
class Words:
    """Words of the texts ``first`` .. of a column: their hashes, and where each text's begin."""
    first: int
    hashes: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)

    def windows(self, size: int, step: int = _STEP) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``size`` consecutive words of one text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        room = np.repeat(self.starts[1:], self.counts)[:n] - np.arange(n)
        start = np.flatnonzero(room >= size)
        forward, back = _powers_to(step, len(self.hashes))
        sums = np.concatenate([np.zeros(1, np.uint64),
                               np.cumsum(self.hashes * forward[:len(self.hashes)], dtype=np.uint64)])
        return start, mixed((sums[start + size] - sums[start]) * back[start])


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def _parts(data: np.ndarray, rule: WordRule, size: int) -> Iterator[tuple[int, int]]:
    """Bounds of parts of about ``size`` bytes that end between words."""
    low = 0
    while low < len(data):
        high = low + size
        while high < len(data) and rule.inside[data[high]]:
            gaps = np.flatnonzero(~rule.inside[data[high:high + size]])
            high += int(gaps[0]) if len(gaps) else size
        yield low, min(high, len(data))
        low = high


def hashed_words(texts: pa.Array, rule: WordRule, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Hashed words of consecutive slices of a text column; null texts have none.

    A slice holds whole texts of about ``slice_bytes`` together, or one longer text, which is
    hashed in parts of that size."""
    offsets, data = _bytes_of(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        bounds = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        if len(part) > slice_bytes:
            hashes = np.concatenate([h for low, high in _parts(part, rule, slice_bytes) for h in
                                     [w.hashes for w in hashed_words(pa.array([part[low:high].tobytes()]), rule, high - low)]])
            yield Words(first, hashes, np.array([0, len(hashes)]))
            first = last
            continue
        inside = rule.inside[part]
        before = np.concatenate([[False], inside[:-1]]) if len(part) else inside
        before[bounds[:-1][bounds[:-1] < len(part)]] = False
        begin = np.flatnonzero(inside & ~before)
        after = np.concatenate([inside[1:], [False]]) if len(part) else inside
        after[bounds[1:][bounds[1:] > 0] - 1] = False
        end = np.flatnonzero(inside & ~after) + 1
        forward, back = _powers_to(_BASE, len(part))
        sums = np.concatenate([np.zeros(1, np.uint64),
                               np.cumsum(rule.value[part] * forward[:len(part)], dtype=np.uint64)])
        hashes = mixed((sums[end] - sums[begin]) * back[begin] + (end - begin).astype(np.uint64))
        yield Words(first, hashes, np.searchsorted(begin, bounds))
        first = last
