"""Pack tokenised documents into as few fixed-length sequences as possible.

How pieces share sequences is decided on their length histogram alone, which has
one entry per possible length however many documents there are. Its configuration
linear program (use as few patterns of lengths as possible so that every piece is
covered) is solved by multiplicative weights: lengths that lag behind become
dearer, and a knapsack dynamic program finds the patterns worth most at the current
prices. Patterns are used whole numbers of times, never beyond the pieces there
are; the few pieces left over are packed best-fit. Pieces then look up their places
by length and rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailspark.llm import bpe
from trailspark.llm.stages import saved

SEQUENCE_TOKENS = 2048
END_ID = 0
ROUNDS = 24
STRENGTH = 0.05
LENGTH_POWER = 1.1


def tokenised_pieces(docs: DataFrame, rank_path: str | None, capacity: int, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every piece; all but a document's first are ``capacity`` long if it is longer."""
    with open(rank_path or bpe.tokenizer_file(bpe.RANK_FILE), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file: under a few MB

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge = bpe.encoder(ranks.value).merge
        for batch in batches:
            rows = []
            for number, value in enumerate(batch.column(1)):
                ids = memoryview(np.array([*merge(value.as_py() or ""), END_ID], "<u4").tobytes())
                end = (len(ids) // 4 - 1) % capacity + 1
                start = 0
                for piece in range(-(-len(ids) // (4 * capacity))):
                    rows.append((number, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
                    start, end = end, end + capacity
            number, *columns = np.array(rows, np.int64).reshape(-1, 5).T
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            columns[0] = columns[0].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(number)), *map(pa.array, columns)], names)

    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


class Plan(NamedTuple):
    """``times[i]`` sequences hold the lengths ``patterns[i]``, longest first."""

    times: list[int]
    patterns: list[tuple[int, ...]]
    bound: list[float]  # no packing takes fewer sequences than the largest of these


def _knapsack(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Most value that fits each room, and the length to take for it (0: none)."""
    capacity = len(prices) - 1
    value, take = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        options = prices[1 : room + 1] + value[room - 1 :: -1]
        best = int(options.argmax())
        if options[best] > value[room - 1]:
            value[room], take[room] = options[best], best + 1
        else:
            value[room], take[room] = value[room - 1], 0
    return value, take


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Patterns that hold all pieces exactly once; ``histogram[n]`` pieces have length n, the last index is the capacity."""
    capacity = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    plan = Plan([], [], [float((histogram * np.arange(capacity + 1)).sum() / capacity)])
    # A little more than in proportion to length: short pieces are kept for rooms that no long one fits.
    sizes = (np.arange(capacity + 1) / capacity) ** LENGTH_POWER
    for turn in range(ROUNDS):
        if left.sum() <= capacity:
            break
        done = 1 - left / np.maximum(histogram, 1)
        mean = float((done * histogram).sum() / histogram.sum())
        prices = np.where(left > 0, sizes * np.exp(STRENGTH * (mean - done)), -1.0)
        value, take = _knapsack(prices)
        # No sequence holds more than this value, so all pieces together need at least so many.
        plan.bound.append(float((histogram * np.maximum(prices, 0)).sum() / value[-1]))
        slack = 0 if turn < ROUNDS // 2 else capacity >> (ROUNDS + 6 - turn)
        # One solved program offers a pattern for every longest piece to start from.
        for length in np.flatnonzero(left)[::-1].tolist():
            pattern, room = [length], capacity - length
            while room and (take[room] or room > 1):
                if take[room]:
                    pattern.append(int(take[room]))
                    room -= pattern[-1]
                else:
                    room -= 1
            if capacity - sum(pattern) > slack:
                continue
            uses = Counter(pattern)
            most = min(int(left[n]) // k for n, k in uses.items())
            times = min(most, -(-int(left[length]) // 3)) if turn < ROUNDS - 4 else most
            if times > 0:
                plan.times.append(times)
                plan.patterns.append(tuple(sorted(pattern, reverse=True)))
                for n, k in uses.items():
                    left[n] -= k * times
    _best_fit(left, plan)
    return plan


def _best_fit(left: np.ndarray, plan: Plan) -> None:
    """Add patterns for the remaining pieces: longest first, each into the fullest sequence that has room.

    As many equal sequences as possible are filled at once, so the work depends on
    the number of different lengths, not of pieces.
    """
    capacity = len(left) - 1
    rooms: list[int] = []
    filled: dict[int, list[tuple[int, tuple[int, ...]]]] = {}

    def put(times: int, pattern: tuple[int, ...], room: int) -> None:
        if room not in filled:
            insort(rooms, room)
        filled.setdefault(room, []).append((times, pattern))

    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, count)
                put(count // each, (length,) * each, capacity - each * length)
                count -= count // each * each
                continue
            room = rooms[at]
            times, pattern = filled[room].pop()
            if not filled[room]:
                del filled[room], rooms[at]
            used = min(times, count)
            count -= used
            if times > used:
                put(times - used, pattern, room)
            put(used, (*pattern, length), room - length)
    for some in filled.values():
        for times, pattern in some:
            plan.times.append(times)
            plan.patterns.append(pattern)


def _places(plan: Plan) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), by length and rank: piece first + i goes to sequence first + i."""
    rows, used, sequence = [], Counter(), 0
    for times, pattern in zip(plan.times, plan.patterns):
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    rows = np.array(rows, np.int64).reshape(-1, 4)
    return rows[np.lexsort((rows[:, 1], rows[:, 0]))]


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    rank_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every piece with its place: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its text's token ids and one end id; only documents longer than
    ``capacity`` are cut. Null and empty texts consist of the end id. Strings that
    name special tokens are ordinary text. Repeated rows are packed each.
    """
    pieces = saved(tokenised_pieces(docs, rank_path, capacity, id_column, text_column), "pieces")
    # Full pieces are sequences of their own. The others are numbered within (length, share), then across shares.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    full = pieces.where(F.col("length") == capacity)
    short = pieces.where(F.col("length") < capacity).withColumn("share", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shares)))
    counts = short.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1))
    counts = saved(counts.withColumn("before", F.coalesce(before, F.lit(0))), "lengths")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # one row per length
        histogram[length] = n
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(histogram)))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "start", "ids_crc32")) - 1
    ranked = short.withColumn("rank", within).join(counts.select("length", "share", "before"), ["length", "share"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, sequences, offsets = places.value.T
        keys = (lengths << 48) + firsts
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + rank, side="right") - 1
            added = [pa.array(sequences[at] + rank - firsts[at]), pa.array(offsets[at])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *added], [*batch.schema.names[:5], "sequence_id", "offset"])

    kind = pieces.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    alone = full.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    return ranked.mapInArrow(place, columns).union(alone)
