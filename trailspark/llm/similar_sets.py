"""Exact Jaccard join of documents on their word shingles, as connected classes.

1. Every document becomes a set of shingle hashes, filed under signatures of its
   segments (see ``segments``); similar sets share a signature. Equal sets are one
   node from here on.
2. All sets of a signature are sent to its smallest member, the hub. Similar sets
   therefore meet at a hub, while common passages cost one row per hub and set
   instead of one per pair. Large meetings are dealt out as pairs of blocks.
3. At a hub, parity bitmaps give a lower bound of the difference of two sets. Sets
   without any possible partner leave before their texts are fetched.
4. The remaining sets are compared element by element, and only links between
   parts not yet joined are kept: the output is a forest, however many pairs link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.llm import segments
from trailspark.llm.stages import runs, saved
from trailspark.llm.wordhash import distinct_by_text, mix, shingle_hashes, words
from trailspark.operators.components import connected_components

BLOCK_SETS = 4096
BLOCK_ELEMENTS = 2_000_000


def similar_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``.

    Documents link when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest id
    reachable by links. A text of fewer words is one shingle as a whole. Null, empty
    and white-space texts have no shingles and link with nothing, not even each
    other. Rows that repeat an id each count as a document; a null id never becomes
    a component id unless no other is in reach. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids = batch.column(0)
            for found in words(batch.column(1)):
                hashes, bounds = distinct_by_text(*shingle_hashes(found, width))
                nodes = _node_keys(hashes, bounds)
                owner, made = segments.signatures(hashes, bounds, percent)
                order = np.argsort(owner, kind="stable")
                made, cuts = made[order].view(np.int64), np.searchsorted(owner[order], np.arange(found.texts + 1))
                maps, keys = [], []
                for i, node in enumerate(nodes.tolist()):
                    # Signatures and bitmap once per task: copies of a text add no more rows to a signature.
                    new = bounds[i + 1] > bounds[i] and node not in seen
                    seen.add(node)
                    maps.append(_parity(hashes[bounds[i] : bounds[i + 1]]).tobytes() if new else None)
                    keys.append(made[cuts[i] : cuts[i + 1]] if new else made[:0])
                sizes = np.concatenate([[0], np.cumsum([len(k) for k in keys])])
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(found.first, found.texts),
                        pa.array(np.diff(bounds)),
                        pa.array(nodes),
                        pa.array(maps, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate(keys))),
                    ],
                    ["doc_id", "n_shingles", "node", "parity", "signatures"],
                )

    sketches = saved(
        docs.mapInArrow(sketch, "doc_id long, n_shingles long, node long, parity binary, signatures array<long>"),
        "sketches",
    )
    meetings = _meetings(sketches)
    alive = saved(_with_partner(meetings, sketches, percent), "meetings")
    links = saved(_verified(alive, _sets(docs, sketches, alive, width), percent), "links", batch_rows=500)
    roots = connected_components(links)

    lowest = sketches.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("lowest"))
    lowest = lowest.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    components = lowest.groupBy("root").agg(F.min("lowest").alias("component_id"))
    by_node = lowest.join(components, "root").select("node", "component_id")
    return (
        sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
        .join(by_node, "node", "left")
        .select(F.col("doc_id").alias(id_column), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def _node_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key per set; equal sets have equal keys."""
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes ^ np.uint64(0xA0761D6478BD642F)), out=total[1:])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _parity(elements: np.ndarray) -> np.ndarray:
    """Bitmap of one to two bits per element: the parity of the elements that fall on each bit.

    Two sets differ in at least as many elements as their bitmaps differ in bits.
    """
    bits = max(64, 1 << int(len(elements)).bit_length())
    odd = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _folded(maps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps of unlike lengths, folded to the shortest one's length."""
    least = min(len(m) for m in maps)
    return np.stack([np.bitwise_xor.reduce(m.reshape(-1, least), axis=0) for m in maps])


def _meetings(sketches: DataFrame) -> DataFrame:
    """(hub, i, j, node, side): the sets to compare, by hub and pair of blocks.

    Blocks i < j are compared with each other, a block i = j within itself.
    """
    filed = sketches.select("node", "n_shingles", F.explode("signatures").alias("signature"))
    hub = F.expr("min(node) over (partition by signature)")
    sent = filed.select("node", "n_shingles", hub.alias("hub")).where("node <> hub").distinct()
    sent = saved(sent, "hubs")
    hubs = sent.select("hub").distinct().join(
        sketches.where("parity is not null").select(F.col("node").alias("hub"), "n_shingles").distinct(), "hub"
    )
    everyone = sent.select("hub", "node", "n_shingles").union(hubs.select("hub", F.col("hub").alias("node"), "n_shingles"))
    blocks = everyone.groupBy("hub").agg(
        F.greatest(
            F.ceil(F.count("*") / F.lit(BLOCK_SETS)), F.ceil(F.sum("n_shingles") / F.lit(BLOCK_ELEMENTS))
        ).cast("int").alias("blocks")
    )
    return (
        everyone.join(blocks, "hub")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("hub", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "own")
    )


def _with_partner(meetings: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Meetings without the sets that the bitmaps prove to have no partner there."""
    maps = sketches.where("parity is not null").groupBy("node").agg(
        F.min("n_shingles").alias("size"), F.min("parity").alias("parity")
    )
    dealt = meetings.join(maps, "node").repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j")

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["hub", "i", "j"]):
            sizes, own = group["size"].to_numpy(), group["own"].to_numpy()
            maps = _folded([np.frombuffer(m, np.uint64) for m in group["parity"].to_pylist()])
            across = group["i"][0].as_py() != group["j"][0].as_py()
            partner = np.zeros(len(sizes), bool)
            for k in range(len(sizes)):
                if not partner[k]:
                    near = _possible(maps, sizes, k, percent)
                    near &= own != own[k] if across else np.arange(len(sizes)) != k
                    partner |= near
                    partner[k] = near.any()
            if partner.any():
                kept = group.select(["hub", "i", "j", "node", "own"]).filter(pa.array(partner))
                yield from kept.combine_chunks().to_batches()

    return dealt.mapInArrow(bounded, "hub long, i int, j int, node long, own int")


def _possible(maps: np.ndarray, sizes: np.ndarray, k: int, percent: int) -> np.ndarray:
    """Which sets the bitmaps allow to be as similar to set k as asked."""
    both = sizes + sizes[k]
    difference = both - 2 * -(-percent * both // (100 + percent))
    return np.bitwise_count(maps ^ maps[k]).sum(axis=1, dtype=np.int64) <= difference


def _sets(docs: DataFrame, sketches: DataFrame, alive: DataFrame, width: int) -> DataFrame:
    """(node, elements) of the sets still in question, made again from one text each."""
    wanted = sketches.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("_id"))
    wanted = wanted.join(alive.select("node").distinct(), "node")
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id"))).select("text", "node")

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column(0)):
                hashes, bounds = distinct_by_text(*shingle_hashes(found, width))
                nodes = _node_keys(hashes, bounds)
                # An id that several texts have also brings texts of other nodes.
                asked = np.flatnonzero(nodes == batch.column(1).slice(found.first, found.texts).to_numpy())
                elements = [hashes[bounds[i] : bounds[i + 1]].tobytes() for i in asked]
                yield pa.RecordBatch.from_arrays([pa.array(nodes[asked]), pa.array(elements, pa.binary())], ["node", "elements"])

    return texts.mapInArrow(again, "node long, elements binary")


def _verified(alive: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): links between similar sets that suffice to join all that are similar."""
    dealt = alive.join(sets, "node").repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["hub", "i", "j"]):
            nodes, own = group["node"].to_numpy(), group["own"].to_numpy()
            elements = [np.frombuffer(e, np.uint64) for e in group["elements"].to_pylist()]
            across = group["i"][0].as_py() != group["j"][0].as_py()
            root = _joined(elements, own if across else None, percent)
            inner = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[inner]), pa.array(nodes[root[inner]])], ["a", "b"])

    return dealt.mapInArrow(linked, "a long, b long")


def _joined(elements: list[np.ndarray], side: np.ndarray | None, percent: int) -> np.ndarray:
    """For each set the first one it is joined with by links; with ``side``, only sets of unlike sides are compared."""
    sizes = np.array([len(e) for e in elements])
    maps = _folded([_parity(e) for e in elements])
    root = np.arange(len(elements))
    for k in range(len(elements) - 1):
        later = _possible(maps, sizes, k, percent) & (root != root[k])
        later[: k + 1] = False
        if side is not None:
            later &= side != side[k]
        later = np.flatnonzero(later)
        if not len(later):
            continue
        others = np.concatenate([elements[i] for i in later])
        place = np.minimum(np.searchsorted(elements[k], others), sizes[k] - 1)
        starts = np.cumsum(sizes[later]) - sizes[later]
        shared = np.add.reduceat((elements[k][place] == others).astype(np.int64), starts)
        similar = later[100 * shared >= percent * (sizes[later] + sizes[k] - shared)]
        if len(similar):
            parts = np.unique(np.append(root[similar], root[k]))
            root[np.isin(root, parts)] = parts[0]
    return root
