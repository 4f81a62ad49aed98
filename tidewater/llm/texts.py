"""Arrow text columns as flat NumPy arrays: bytes, words, lines and their 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. All of them are single bytes in UTF-8, so words can be found on bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
NEWLINE = 10

# Texts are worked on in runs of about this many bytes, which bounds the arrays beside them.
RUN_BYTES = 2 << 20
# Longer runs repeat more words, of which a memo looks up each only once.
MEMO_RUN_BYTES = 8 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit keys over the whole key (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(n, np.uint64)
    ones[1:] = _BASE
    up = np.multiply.accumulate(ones)
    ones[1:] = _BASE_INVERSE
    return up, np.multiply.accumulate(ones)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span ``[start, end)``, from one prefix sum over ``data``."""
    n = 1 << max(16, int(len(data) + 1).bit_length())
    up, down = powers(n)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Bytes:
    """UTF-8 bytes of consecutive texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of bytes marked ``inside`` within one text: starts, ends, text numbers."""
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        first = inside & np.r_[True, ~inside[:-1]] if len(inside) else inside
        first |= inside & edge[:-1]
        last = inside & np.r_[~inside[1:], True] if len(inside) else inside
        last |= inside & edge[1:]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, self.text_of(starts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(~WHITE[self.data])


def as_bytes(texts: pa.Array) -> Bytes:
    """The bytes of a string or binary column; a null text counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = texts.buffers()
    if not len(texts):
        return Bytes(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Bytes(data[bounds[0]:bounds[-1]], bounds - bounds[0])


def runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[pa.Array]:
    """Cut a column into consecutive slices of about ``run_bytes`` (one text at least, always whole)."""
    bounds = as_bytes(texts).bounds
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + run_bytes, "right")) - 1)
        yield texts.slice(lo, hi - lo)
        lo = hi


def numbered_runs(texts: pa.Array, run_bytes: int = MEMO_RUN_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The runs of a column, each with the place of its first text."""
    at = 0
    for run in runs(texts, run_bytes):
        yield at, run
        at += len(run)


def in_runs(function, texts: pa.Array, type_: pa.DataType, run_bytes: int = RUN_BYTES) -> pa.Array:
    """Apply ``function`` to each run of ``texts`` and join the resulting arrays."""
    parts = [function(run) for run in runs(texts, run_bytes)]
    return pa.concat_arrays([p.cast(type_) if p.type != type_ else p for p in parts]) if parts else pa.array([], type_)


_GRAM_FACTORS = np.random.default_rng(20240608).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def gram_hashes(word_hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``n`` consecutive words of one text, and the index of its first word."""
    count = len(word_hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total += word_hashes[k:count + k] * _GRAM_FACTORS[k]
    whole = np.flatnonzero(text[:count] == text[n - 1:])
    return mix(total[whole]), whole


def computed(function, type_: str, *columns: Column) -> Column:
    """A column that ``function`` computes from whole Arrow arrays, run once for each row.

    Spark may repeat a deterministic function for each use of its result; these are costly.
    """
    return F.arrow_udf(function, type_).asNondeterministic()(*columns)


# Bytes that a memo's entry takes beside its key and value.
ENTRY_BYTES = 160


@dataclass
class Memo:
    """Values of distinct keys, each computed once while the memo holds it.

    ``compute`` maps a list of keys to a list of byte strings. A memo of more than ``limit`` bytes is
    emptied, so its memory is bounded; results do not depend on it. Keys are computed in groups
    whose arrays fit in a processor's cache.
    """

    compute: Callable[[list[bytes]], list[bytes]]
    limit: int = 64 << 20
    group: int = 4_000

    def __post_init__(self) -> None:
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def distinct(self, keys: pa.Array) -> tuple[list[bytes], pa.Array]:
        """The values of the distinct keys of a binary column, and each key's place among them."""
        coded = keys.dictionary_encode()
        names = coded.dictionary.to_pylist()
        if self.size > self.limit:
            self.known.clear()
            self.size = 0
        values = list(map(self.known.get, names))
        missing = [i for i, value in enumerate(values) if value is None]
        for at in range(0, len(missing), self.group):
            places = missing[at:at + self.group]
            for i, value in zip(places, self.compute([names[i] for i in places])):
                values[i] = self.known[names[i]] = value
                self.size += len(names[i]) + len(value) + ENTRY_BYTES
        return values, coded.indices

    def __call__(self, keys: pa.Array) -> pa.Array:
        """The value of each key of a binary column; their bytes lie end to end in its buffer."""
        if not len(keys):
            return pa.array([], pa.large_binary())
        values, places = self.distinct(keys)
        return pa.array(values, pa.large_binary()).take(places)


def packed(b: Bytes, starts: np.ndarray, ends: np.ndarray, inside: np.ndarray) -> pa.Array:
    """Spans that cover exactly the bytes marked ``inside``, as a binary column."""
    bounds = np.r_[0, np.cumsum(ends - starts)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(b.data[inside])])


def values_of(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that a binary column packs, end to end, and the bounds of each row."""
    b = as_bytes(column)
    size = np.dtype(dtype).itemsize
    return np.frombuffer(np.ascontiguousarray(b.data), dtype), b.bounds // size
