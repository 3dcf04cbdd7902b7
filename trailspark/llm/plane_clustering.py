"""Centroid clustering of integer vectors by bit planes.

A vector's components become integers, and bit i of all its 64 components makes
one 64-bit word, its plane i. With two's complement weights, the dot product of
two vectors is the weighted sum of the set bits that their planes have in common,
so distances come from AND and population count alone and have no rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.llm.stages import saved
from trailspark.llm.topk_search import integer_components

COMPONENTS = 64  # one bit of each fills a 64-bit word


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Each vector's cluster after ``rounds`` of assigning all vectors and moving the centroids.

    Returns ``id_column``, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all), centroid (array of long).

    Vectors with an id and exactly 64 components, none null or non-finite, take part;
    others are left out. Components count as floor(1024 * x). The first centroids are the
    vectors with the smallest SHA-256 of ``<seed>:<id>``; fewer vectors give fewer
    clusters, an empty table an empty result. Repeated rows count as vectors of their own.
    Distance ties go to the smaller cluster number; a cluster without vectors keeps its
    centroid. Squared distances must fit 64 bits.
    """
    spark = vectors.sparkSession
    kept = vectors.select(F.col(id_column).cast("long").alias("id"), integer_components(F.col(vector_column)).alias("v"))
    kept = kept.where(F.col("id").isNotNull() & (F.size("v") == COMPONENTS))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(hashed, "id", "v").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], _result_schema(id_column))
    centroids = np.array([row["v"] for row in first], dtype=np.int64)
    low, high = kept.agg(F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    bits = max((low if low >= 0 else ~low).bit_length(), (high if high >= 0 else ~high).bit_length()) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["v"].flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
            planes = to_planes(values, bits)
            lists = pa.ListArray.from_arrays(np.arange(len(planes) + 1, dtype=np.int32) * bits, planes.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([batch["id"], lists, pa.array(_own_products(planes))], ["id", "planes", "norm"])

    packed = saved(kept.mapInArrow(pack, "id long, planes array<long>, norm long"), "planes")
    for _ in range(rounds):
        moved = _moved(packed, centroids, bits)
        if np.array_equal(moved, centroids):
            break  # further rounds would repeat this one
        centroids = moved
    return _assigned(packed, centroids, bits, id_column)


def to_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Planes 0 .. bits - 1 of every row of 64 integers, in two's complement."""
    planes = np.empty((len(values), bits), dtype=np.uint64)
    for i in range(bits):
        plane = ((values >> i) & 1).astype(np.uint8)
        planes[:, i] = np.packbits(plane, axis=1, bitorder="little").view("<u8")[:, 0]
    return planes


def _weights(bits: int) -> np.ndarray:
    """Value of each plane's bits; the highest one carries the sign."""
    weights = np.left_shift(np.int64(1), np.arange(bits, dtype=np.int64))
    weights[-1] = -weights[-1]
    return weights


def dot_products(planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact dot product of each row of ``planes`` with one vector's planes."""
    weights = _weights(planes.shape[1])
    total = np.zeros(len(planes), dtype=np.int64)
    for weight, plane in zip(weights, other):
        if plane:
            total += weight * (np.bitwise_count(planes & plane) @ weights)
    return total


def _own_products(planes: np.ndarray) -> np.ndarray:
    weights = _weights(planes.shape[1])
    total = np.zeros(len(planes), dtype=np.int64)
    for i, weight in enumerate(weights):
        total += weight * (np.bitwise_count(planes & planes[:, i : i + 1]) @ weights)
    return total


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Planes, nearest centroid and squared distance of each vector of ``batch``."""
    planes = batch["planes"].flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, bits)
    norm = batch["norm"].to_numpy()
    distances = [norm - 2 * dot_products(planes, c) + (v * v).sum() for c, v in zip(to_planes(centroids, bits), centroids)]
    distances = np.stack(distances, axis=1)
    cluster = np.argmin(distances, axis=1)
    return planes, cluster, distances[np.arange(len(cluster)), cluster]


def _moved(packed: DataFrame, centroids: np.ndarray, bits: int) -> np.ndarray:
    """Each centroid's vectors' componentwise floor(sum / count); a centroid without vectors stays."""
    weights = _weights(bits)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(centroids), dtype=np.int64)
        sums = np.zeros((len(centroids), COMPONENTS), dtype=np.int64)
        for batch in batches:
            planes, cluster, _ = _nearest(batch, centroids, bits)
            count += np.bincount(cluster, minlength=len(centroids))
            for c in np.unique(cluster):
                own = np.unpackbits(planes[cluster == c].view(np.uint8), axis=1, bitorder="little")
                sums[c] += weights @ own.sum(axis=0, dtype=np.int64).reshape(bits, COMPONENTS)
        cluster, component = np.indices(sums.shape, dtype=np.int32)
        columns = [cluster.ravel(), component.ravel(), np.repeat(count, COMPONENTS), sums.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "component", "n", "total"])

    parts = packed.mapInArrow(totals, "cluster int, component int, n long, total long")
    whole = parts.groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    moved = centroids.copy()
    for row in whole.where("n > 0").collect():  # one row per cluster and component
        moved[row["cluster"], row["component"]] = int(row["total"]) // row["n"]
    return moved


def _result_schema(id_column: str) -> str:
    return f"`{id_column}` long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"


def _assigned(packed: DataFrame, centroids: np.ndarray, bits: int, id_column: str) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = _nearest(batch, centroids, bits)
            columns = [batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    spark = packed.sparkSession
    rows = saved(packed.mapInArrow(assign, "id long, cluster int, distance long"), "clusters")
    inertia = {row["cluster"]: row["d"] for row in rows.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    total = sum(inertia.values())
    about = [(c, d, total, centroids[c].tolist()) for c, d in inertia.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    joined = rows.join(F.broadcast(about), "cluster")  # one row per cluster
    return joined.select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
