"""Words of many texts at once, as 64-bit hashes held in numpy arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased unless asked otherwise. All of these are single
bytes in UTF-8, so an Arrow string column can be cut into words without decoding
it. A word's hash is a polynomial over a random value per byte, taken from one
running sum over the whole buffer; equal words have equal hashes wherever they
stand, and different words differ except with a chance of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CASED_VALUE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUE = _CASED_VALUE[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SHINGLE_BASE = np.uint64(0xC2B2AE3D27D4EB4F)

# A slice takes some 50 times its bytes while it is worked on, in every Python worker of an executor.
SLICE_BYTES = 1 << 20
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept for later slices."""
    global _powers, _inverses
    if len(_powers) < length:
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            factors = np.full(length, base, dtype=np.uint64)
            factors[0] = 1
            tables.append(np.cumprod(factors, dtype=np.uint64))
        _powers, _inverses = tables
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fold_case(raw: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return _LOWER[raw]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    starts = starts[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, starts


@dataclass
class Words:
    """Words of the texts first .. first + len(bounds) - 2 of a column.

    ``hashes[bounds[i]:bounds[i + 1]]`` are the words of text ``first + i``;
    ``begins`` and ``ends`` are their byte positions in ``raw``, in which
    ``offsets`` has the texts' own bounds.
    """

    first: int
    raw: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1


def slices(starts: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes; a longer text stands alone."""
    i, n = 0, len(starts) - 1
    while i < n:
        j = int(np.searchsorted(starts, starts[i] + size, side="right")) - 1
        j = min(n, max(j, i + 1))
        yield i, j
        i = j


def words(column: pa.Array, size: int = SLICE_BYTES, lower: bool = True) -> Iterator[Words]:
    """Cut every text of ``column`` into words, in slices that bound the memory used."""
    data, starts = text_buffers(column)
    for i, j in slices(starts, size):
        yield _cut(i, data[starts[i] : starts[j]], starts[i : j + 1] - starts[i], _BYTE_VALUE if lower else _CASED_VALUE)


def _cut(first: int, raw: np.ndarray, starts: np.ndarray, values: np.ndarray = _BYTE_VALUE) -> Words:
    n = len(raw)
    letter = np.empty(n + 2, dtype=bool)
    letter[0] = letter[-1] = False
    np.logical_not(_SPACE[raw], out=letter[1:-1])
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    begins, ends = edges[0::2], edges[1::2]
    # A text may end and the next begin without white space between them.
    inner = starts[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < n)])
    inner = inner[letter[inner] & letter[inner + 1]]
    if len(inner):
        begins = np.sort(np.concatenate([begins, inner]))
        ends = np.sort(np.concatenate([ends, inner]))
    powers, inverses = _power_tables(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values[raw] * powers[:n], out=total[1:])
    hashes = mix((total[ends] - total[begins]) * inverses[begins])
    return Words(first, raw, begins, ends, hashes, np.searchsorted(begins, starts), starts)


def shingle_hashes(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of each text, and their bounds by text.

    A text with fewer words gives its whole sequence as its only shingle; one
    without words gives none. Repeated shingles are kept.
    """
    counts = np.diff(found.bounds)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    heads = np.repeat(found.bounds[:-1] - bounds[:-1], made) + np.arange(bounds[-1])
    lengths = np.repeat(np.minimum(counts, width), made)
    total = np.zeros(len(heads), dtype=np.uint64)
    last = max(len(found.hashes) - 1, 0)
    for k in range(width):
        inside = k < lengths
        step = total * _SHINGLE_BASE + found.hashes[np.minimum(heads + k, last)] if len(heads) else total
        total = step if inside.all() else np.where(inside, step, total)
    return mix(total + lengths.astype(np.uint64)), bounds


def distinct_by_text(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes sorted and without repeats, with the new bounds."""
    parts = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    sizes = np.fromiter((len(p) for p in parts), dtype=np.int64, count=len(parts))
    joined = np.concatenate(parts) if parts else hashes[:0]
    return joined, np.concatenate([[0], np.cumsum(sizes)])
