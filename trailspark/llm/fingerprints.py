"""Document fingerprints: the smallest hashes of a text's word shingles.

A sketch is the sorted array of the ``SIZE`` smallest distinct shingle hashes, cut
to 48 bits. The sketch of a union is the ``SIZE`` smallest of both sketches, so
parts of a text, or of a corpus, can be sketched apart and merged. Two sketches
estimate resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.llm.wordhash import shingle_hashes, words

SIZE = 128
WIDTH = 5
_SPACE = float(1 << 48)


def sketches(texts: pa.Array, size: int = SIZE, width: int = WIDTH) -> list[np.ndarray]:
    """One sketch per text; null, empty and white-space texts have an empty one."""
    made = []
    for found in words(texts):
        hashes, bounds = shingle_hashes(found, width)
        hashes = hashes >> np.uint64(16)
        counts = np.diff(bounds)
        # Of a long text, hashes above this limit are hardly ever among the smallest.
        limits = np.where(counts > 4 * size, 3 * size / np.maximum(counts, 1) * _SPACE, _SPACE).astype(np.uint64)
        low = np.flatnonzero(hashes <= np.repeat(limits, counts))
        cuts = np.searchsorted(low, bounds)
        low = hashes[low]
        for i, n in enumerate(counts.tolist()):
            smallest = np.unique(low[cuts[i] : cuts[i + 1]])
            if len(smallest) < size and n > 4 * size:  # many repeats
                smallest = np.unique(hashes[bounds[i] : bounds[i + 1]])
            made.append(smallest[:size])
    return made


def merged(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """Sketch of what ``a`` and ``b`` describe together."""
    return np.union1d(a, b)[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated Jaccard similarity of the shingle sets; 1 for two empty ones, 0 for one."""
    both = merged(a, b, size)
    if not len(both):
        return 1.0
    return len(np.intersect1d(both, np.intersect1d(a, b, assume_unique=True), assume_unique=True)) / len(both)


def distinct_shingles(sketch: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(sketch)) if len(sketch) < size else (size - 1) / ((float(sketch[-1]) + 1) / _SPACE)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` also has; 1 if ``a`` is empty."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return min(1.0, shared / distinct_shingles(a, size))


def to_text(sketch: np.ndarray) -> str:
    """Base64 of the hashes, six bytes each, smallest first."""
    return base64.b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (2, 0))).reshape(-1).view(">u8").astype(np.uint64)


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's id with ``fingerprint`` and the estimated ``n_distinct`` of its shingles.

    Equal texts have equal fingerprints. Null, empty and white-space texts have an
    empty fingerprint. Rows are judged alone, so repeated ids and null ids stay.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sketches(batch.column(1))
            columns = [batch.column(0), pa.array(map(to_text, found), pa.string()), pa.array(map(distinct_shingles, found), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "fingerprint", "n_distinct"])

    docs = docs.select(id_column, F.col(text_column).cast("string").alias("text"))
    return docs.mapInArrow(sketch, f"`{id_column}` {docs.schema[0].dataType.simpleString()}, fingerprint string, n_distinct double")
