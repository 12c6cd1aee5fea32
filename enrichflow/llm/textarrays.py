"""Vectorised byte and word operations on batches of texts, for use inside Spark tasks.

A batch is one ``uint8`` array holding all texts end to end and the offsets between them,
which is how Arrow stores strings, so no text becomes a Python object here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in pieces of about this many bytes (a longer text is a piece of its own).
CHUNK_BYTES = 2_000_000
#: The same for steps that hold several 64-bit numbers per byte at once, as for n-grams or shingles.
WIDE_CHUNK_BYTES = 500_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes between terms: everything but ASCII letters, digits and the bytes of other scripts.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def text_chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) of consecutive runs of texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    texts = column.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i, 0 where the range is empty."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (every input bit affects every output bit)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        for base, name in ((_BASE, "_powers"), (pow(_BASE, -1, 2**64), "_inverse_powers")):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _powers, _inverse_powers


def prefix_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes many substrings ``data[start:end]`` at once."""
    powers, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * inverse[starts])


@dataclass
class Words:
    """The words of a batch; A-Z count as lower case in the hashes."""

    hashes: np.ndarray      # one 64-bit hash per word
    starts: np.ndarray      # byte position of each word in the batch
    bounds: np.ndarray      # words of text i are bounds[i]:bounds[i + 1]


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE
               ) -> tuple[np.ndarray, np.ndarray]:
    """Start and end position of every run of bytes outside ``breaks``; none crosses texts."""
    solid = np.zeros(len(data) + 1, bool)
    np.logical_not(breaks[data], out=solid[:-1])
    begins = solid[:-1].copy()
    begins[1:] &= ~solid[:-2]
    ends = solid[:-1] & ~solid[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE) -> Words:
    """The words of a batch, separated by white space or other ``breaks``."""
    starts, ends = word_spans(data, offsets, breaks)
    return Words(prefix_hashes(_LOWER[data])(starts, ends), starts, np.searchsorted(starts, offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and their bounds per text.

    A text with fewer words gives one hash of its whole word sequence; one without words none.
    """
    counts = np.diff(found.bounds)
    out = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(out)])
    first = np.repeat(found.bounds[:-1] - bounds[:-1], out) + np.arange(bounds[-1])
    length = np.repeat(np.minimum(counts, size), out)
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    total = length.astype(np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + np.where(k < length, padded[first + k], np.uint64(0))
    return mix(total), bounds
