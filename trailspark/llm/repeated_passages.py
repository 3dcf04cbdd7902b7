"""Removal of passages that stand in an earlier document too.

A window is ``width`` consecutive words. All windows of a text whose smallest
eight-word shingle is the same stand in a row and form a block; windows that are
equal have the same smallest shingle, the block's anchor, wherever they stand. That
makes it enough to count anchors, a twentieth of all windows:

1. Every task counts its anchors by document in a count-min sketch. The merged
   sketches never put an anchor's count too low, so no repeated window is lost.
2. Blocks whose anchor may be in two documents are grouped exactly, by content. A
   block with equal content in an earlier document goes as a whole.
3. Where one anchor has blocks of different content, as at the edges of a passage,
   their windows are grouped exactly one by one.

The removed words follow from the first document of every group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.llm import wordhash
from trailspark.llm.stages import saved

SHINGLE = 8
# Bytes of text for each cell of the sketch; about a quarter as many as an anchor has.
CELL_BYTES = 32
SKETCH_ROWS = 2
# Bits of a map that is sent to all tasks, at most: 256 MB. Beyond it estimates get looser, results stay.
MOST_CELLS = 1 << 31
_LAST = 2**63 - 1
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 2**64))
_SHINGLE_BASE = np.uint64(0x9FB21C651E98DF25)
_SPACE = re.compile(rb"[\x09-\x0D\x20]")
# Texts are handed back in batches of about so many bytes.
BATCH_BYTES = 32 << 20


@dataclass
class Stretch:
    """Words of one or more texts: ``hashes[bounds[i]:bounds[i + 1]]`` belong to text ``rows[i]``, from its word ``skipped[i]`` on."""

    rows: np.ndarray
    skipped: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def _cut_long(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts with long ones cut into pieces between words, and the row of each piece."""
    data, starts = wordhash.text_buffers(column)
    cuts = []
    for row in np.flatnonzero(np.diff(starts) > 2 * wordhash.SLICE_BYTES):
        at = starts[row] + wordhash.SLICE_BYTES
        while at < starts[row + 1]:
            # A word may be longer than a piece; then the piece grows with it.
            gaps = np.flatnonzero(np.isin(data[at : min(at + wordhash.SLICE_BYTES, starts[row + 1])], [32, 9, 10, 11, 12, 13]))
            if len(gaps):
                cuts.append(at + gaps[0])
                at = cuts[-1]
            at += wordhash.SLICE_BYTES
    rows = np.arange(len(starts) - 1)
    if cuts:
        rows = np.insert(rows, np.searchsorted(starts, cuts, side="right"), np.searchsorted(starts, cuts, side="right") - 1)
        starts = np.sort(np.concatenate([starts, cuts]))
    buffers = [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers), rows


def stretches(column: pa.Array, width: int) -> Iterator[Stretch]:
    """All words of all texts, in stretches of bounded size.

    A text that goes over several repeats the last ``width`` - 1 words before, so each window is in one of them.
    """
    pieces, rows = _cut_long(column)
    row, held, skipped = -1, np.zeros(0, dtype=np.uint64), 0
    for found in wordhash.words(pieces, lower=False):
        own = rows[found.first : found.first + found.texts]
        first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        bounds = np.append(found.bounds[first], len(found.hashes))
        before = np.zeros(len(first), dtype=np.int64)
        hashes = found.hashes
        if own[0] == row:
            hashes = np.concatenate([held, hashes])
            bounds[1:] += len(held)
            before[0] = skipped
        yield Stretch(own[first], before, hashes, bounds)
        row = own[-1]
        held = hashes[max(bounds[-2], bounds[-1] - width + 1) :]
        skipped = before[-1] + bounds[-1] - bounds[-2] - len(held)


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Least of every ``size`` consecutive values."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


@dataclass
class Windows:
    """Every window of a stretch: its row, place in the text, anchor, content, and where blocks begin."""

    row: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    block: np.ndarray
    last: np.ndarray  # content of the words from a block's first to its last


def windows(found: Stretch, width: int) -> Windows:
    shingle = min(SHINGLE, width)
    n = len(found.hashes)
    counts = np.maximum(np.diff(found.bounds) - width + 1, 0)
    if not counts.any():
        return Windows(*(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, np.int64, np.uint64)))
    made = np.zeros(n - shingle + 1, dtype=np.uint64)
    for i in range(shingle):
        made = made * _SHINGLE_BASE + found.hashes[i : n - shingle + 1 + i]
    anchor = _smallest(wordhash.mix(made), width - shingle + 1)
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(found.bounds[:-1], counts) + inner
    row, anchor = np.repeat(found.rows, counts), anchor[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (inner[1:] == 0)
    block = np.flatnonzero(new)
    powers = np.full(n, _BASE)
    powers[0] = 1
    inverse = np.full(n, _BASE_INVERSE)
    inverse[0] = 1
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(found.hashes * np.cumprod(powers), out=total[1:])
    inverse = np.cumprod(inverse)

    def content(first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return wordhash.mix((total[end] - total[first]) * inverse[first] + (end - first).astype(np.uint64))

    ends = np.append(block[1:], len(at)) - 1
    return Windows(
        row, np.repeat(found.skipped, counts) + inner, anchor, content(at, at + width), block, content(at[block], at[ends] + width)
    )


def _cells(anchor: np.ndarray, cells: int) -> np.ndarray:
    """The cell of each anchor in every row of the sketch, one row after the other."""
    each = np.uint64(cells // SKETCH_ROWS)
    return np.stack([wordhash.mix(anchor + np.uint64(i + 1)) % each + np.uint64(i) * each for i in range(SKETCH_ROWS)])


def _marked(bits: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Whether all of an anchor's cells are marked."""
    at = _cells(anchor, len(bits) * 8)
    return ((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def _bit_map(cells: DataFrame, size: int) -> np.ndarray:
    """``size`` bits with those in column ``cell`` set."""
    bits = np.zeros(size // 8, dtype=np.uint8)
    bucket = (F.col("cell") / 32768).cast("long")
    position = F.pmod("cell", F.lit(32768)).cast("long")
    for row in cells.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(position).alias("bits")).toLocalIterator():
        part = np.frombuffer(row["bits"], dtype=np.uint8)
        bits[row["bucket"] * 4096 : (row["bucket"] + 1) * 4096] = part
    return bits


def _size(wanted: int) -> int:
    """Bits of a map with at least ``wanted`` cells: a power of two within bounds."""
    return min(max(1 << int(wanted).bit_length(), 1 << 16), MOST_CELLS)


def drop_repeated_passages(
    docs: DataFrame, width: int = 50, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Texts without the words of any ``width`` consecutive ones that a document with a smaller id has too.

    Returns one row per row of ``docs``: ``id_column``, n_words, n_removed, kept (the
    words left, joined by single spaces). Words are split at ASCII white space and
    compared as they are. All windows are judged on the texts as given, so a passage
    goes from all documents but the first. Null texts have no words. A row without an id comes after all
    others; rows with the same id take nothing from each other. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("_own"), F.col(text_column).cast("string").alias("text"))
    rows = rows.withColumns({"id": F.coalesce("_own", F.lit(_LAST)), "mark": F.xxhash64("text")})
    size = _size((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CELL_BYTES)
    counted = _counted(rows, width, size).groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    blocks = saved(_spans(rows, _bit_map(counted.select("cell"), size), width, whole=True), "blocks")
    spans = _later(blocks)
    contents = blocks.groupBy("anchor", "content").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    mixed = contents.groupBy("anchor").agg(F.count("*").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    mixed = saved(mixed.where("n > 1 and low < high").select("anchor"), "mixed-anchors")
    n_mixed = mixed.count()
    if n_mixed:
        size = _size(8 * n_mixed)
        bits = _bit_map(_cells_of(mixed, size), size)
        spans = spans.union(_later(saved(_spans(rows, bits, width, whole=False), "windows")))
    spans = spans.groupBy("id", "mark").agg(F.array_sort(F.collect_list(F.struct("start", "words"))).alias("spans"))
    joined = rows.join(spans, ["id", "mark"], "left").select("_own", "text", "spans")
    kept = joined.mapInArrow(_cleaned, "id long, n_words long, n_removed long, kept string")
    return kept.withColumnRenamed("id", id_column)


def _counted(rows: DataFrame, width: int, size: int) -> DataFrame:
    """(cell, n): sketches of how many documents hold each anchor, one after the other."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in stretches(batch["text"], width):
                seen = windows(found, width)
                row, anchor = seen.row[seen.block], seen.anchor[seen.block]
                order = np.lexsort((anchor, row))
                row, anchor = row[order], anchor[order]
                once = np.ones(len(row), dtype=bool)
                once[1:] = (row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1])
                cell, n = np.unique(_cells(anchor[once], size), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int64)), pa.array(n.astype(np.int64))], ["cell", "n"])

    return rows.select("text").mapInArrow(count, "cell long, n long")


def _cells_of(anchors: DataFrame, size: int) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _cells(batch["anchor"].to_numpy().view(np.uint64), size)
            yield pa.RecordBatch.from_arrays([pa.array(cells.ravel().astype(np.int64))], ["cell"])

    return anchors.mapInArrow(place, "cell long")


def _spans(rows: DataFrame, bits: np.ndarray, width: int, whole: bool) -> DataFrame:
    """Blocks (``whole``) or single windows whose anchor is marked in ``bits``.

    Columns: anchor, content (hash), id, mark, start (word), words.
    """
    marked = rows.sparkSession.sparkContext.broadcast(bits)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = batch["id"].to_numpy(), batch["mark"].to_numpy()
            for found in stretches(batch["text"], width):
                seen = windows(found, width)
                sizes = np.diff(np.append(seen.block, len(seen.row)))
                good = _marked(marked.value, seen.anchor[seen.block])
                if whole:
                    at, content, words = seen.block[good], seen.last[good], sizes[good] + width - 1
                else:
                    at = np.flatnonzero(np.repeat(good, sizes))
                    content, words = seen.content[at], np.full(len(at), width)
                row = seen.row[at]
                columns = [seen.anchor[at].view(np.int64), content.view(np.int64), ids[row], marks[row], seen.start[at], words]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = ["anchor", "content", "id", "mark", "start", "words"]
    return rows.select("id", "mark", "text").mapInArrow(choose, ", ".join(f"{c} long" for c in names))


def _later(spans: DataFrame) -> DataFrame:
    """(id, mark, start, words) of spans whose content a smaller id has too."""
    first = spans.groupBy("anchor", "content").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    # Saved, because adaptive execution can split a very common content only in a join of shuffled tables.
    repeated = saved(first.where("last > first").drop("last"), "repeated")
    return spans.join(repeated, ["anchor", "content"]).where("id > first").select("id", "mark", "start", "words")


def _pieces(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of about a slice, cut at white space."""
    at = 0
    while at < len(text):
        gap = _SPACE.search(text, at + wordhash.SLICE_BYTES)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def without(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Number of words, of words inside ``spans`` (start, words; ascending), and the others joined by single spaces."""
    kept, n, removed, turn, done = [], 0, 0, 0, 0
    for piece in _pieces(text):
        words = piece.split()
        end, left = n + len(words), []
        # ``done``: words before it are dealt with.
        while turn < len(spans) and spans[turn][0] < end:
            start, stop = spans[turn][0], sum(spans[turn])
            if start > done:
                left += words[done - n : start - n]
            removed += max(0, min(stop, end) - max(start, done))
            done = max(done, min(stop, end))
            if stop > end:
                break
            turn += 1
        left += words[done - n :]
        done = n = end
        if left:
            kept.append(b" ".join(left))
    return n, removed, b" ".join(kept)


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_words", "n_removed", "kept"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    for batch in batches:
        rows, size = [], 0
        for own, text, spans in zip(batch["_own"], batch["text"], batch["spans"]):
            spans = [(s["start"], s["words"]) for s in spans.as_py() or []]
            made = without((text.as_py() or "").encode(), spans)
            rows.append((own.as_py(), *made))
            size += len(made[2])
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
