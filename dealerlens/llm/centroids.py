"""Clustering of vectors around centroids, in exact whole numbers.

The vectors are put in the order of a Hilbert curve, so that close vectors
become neighbours, and cut into blocks that know the least and greatest value
of each component.  This box shows which centroids can be nearest to some
vector of the block; only these are compared with each of its vectors.  The
blocks are stored once and read again by every round, and what a round brings
back from a task is one sum for each centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlens.session import ensure_checkpoint_dir

#: A component x becomes the whole number floor(SCALE * x).
SCALE = 64
#: Components of this size or more have squared distances that no long holds.
TOO_LARGE = 2.0**22
BLOCK_VECTORS = 128
#: The curve runs through this many sums of components, with so many bits each.
CURVE_SUMS = 8
CURVE_BITS = 7

SUMS = "cluster int, n long, inertia long, sums array<long>"


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (numbers below ``2**bits``) on the Hilbert curve.

    The columns are turned and mirrored bit by bit into the curve's own axes,
    whose bits then alternate in the result.
    """
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = (place << 1) | ((axis >> bit) & 1)
    return place


def curve_place(vectors: np.ndarray) -> np.ndarray:
    """Place of each vector on a Hilbert curve through sums of its components.

    Each sum takes half of the components with a minus, each time another half.
    A unit vector's sums stay below ``SCALE`` times the root of its length.
    """
    at = np.arange(vectors.shape[1])
    signs = 1 - 2 * (np.bitwise_count(at[:, None] & np.arange(1, CURVE_SUMS + 1)).astype(np.int64) & 1)
    reach = max(1, int(SCALE * np.sqrt(vectors.shape[1])))
    cells = ((vectors @ signs + reach) << CURVE_BITS) // (2 * reach)
    return hilbert(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector between ``low`` and ``high``.

    The difference of a vector's squared distances to two centroids is linear
    in the vector, so a corner of the box has its least value.  A centroid that
    is farther than the one nearest to the middle even there is out.
    """
    middle = ((centroids * 2 - low - high) ** 2).sum(1).argmin()
    apart = centroids - centroids[middle]
    least = ((centroids**2).sum(1) - (centroids[middle]**2).sum()
             - 2 * np.where(apart > 0, apart * high, apart * low).sum(1))
    return np.flatnonzero(least <= 0)


def nearest(block: np.ndarray, low: np.ndarray, high: np.ndarray,
            centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of, and squared distance to, the nearest centroid of each vector; the first of equals."""
    left = candidates(low, high, centroids)
    distance = np.stack([((block - centroids[c]) ** 2).sum(1) for c in left])
    best = distance.argmin(0)
    return left[best], distance[best, np.arange(len(block))]


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _whole(values: np.ndarray) -> np.ndarray:
    return np.floor(values.astype(np.float64) * SCALE).astype(np.int64)


def _blocks(kept: DataFrame, size: int) -> DataFrame:
    """The vectors in blocks along the curve: ``ids``, ``vectors``, ``low`` and ``high``."""
    own = kept.schema["vec_id"].dataType
    placed = T.StructType([T.StructField("place", T.LongType()), T.StructField("vec_id", own),
                           T.StructField("vector", T.ArrayType(T.LongType()))])
    numbers = T.ArrayType(T.LongType())
    blocks = T.StructType([T.StructField("ids", T.ArrayType(own)), *(
        T.StructField(name, numbers) for name in ("vectors", "low", "high"))])

    def lists(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), values.ravel())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _whole(_rows(batch.column("vector"), size))
            yield pa.RecordBatch.from_arrays(
                [pa.array(curve_place(vectors)), batch.column("vec_id"), lists(vectors)],
                names=placed.fieldNames())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _rows(batch.column("vector"), size)
            edges = np.r_[np.arange(0, len(vectors), BLOCK_VECTORS), len(vectors)]
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(pa.array(edges, pa.int32()), batch.column("vec_id")),
                pa.ListArray.from_arrays(pa.array(edges * size, pa.int32()), vectors.ravel()),
                lists(np.minimum.reduceat(vectors, edges[:-1])),
                lists(np.maximum.reduceat(vectors, edges[:-1]))], names=blocks.fieldNames())

    # The id splits a vector that a large part of the table repeats.
    return (kept.mapInArrow(place, placed).repartitionByRange("place", "vec_id")
            .sortWithinPartitions("place", "vec_id").mapInArrow(cut, blocks).checkpoint())


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple]:
    """Ids, vectors, nearest centroids and their distances, block by block."""
    size = centroids.shape[1]
    for i in range(batch.num_rows):
        block, low, high = (batch.column(name)[i].values.to_numpy().reshape(-1, size)
                            for name in ("vectors", "low", "high"))
        yield (batch.column("ids")[i].values, block, *nearest(block, low[0], high[0], centroids))


def _summed(blocks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each centroid's number of vectors, their summed distance and their summed components."""
    count, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, size + 2), np.int64)
        for batch in batches:
            for _, block, cluster, distance in _assigned(batch, centroids):
                np.add.at(total, cluster, np.column_stack([np.ones_like(distance), distance, block]))
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(np.arange(count), pa.int32()), "n": total[:, 0], "inertia": total[:, 1],
            "sums": pa.array(list(total[:, 2:]), pa.list_(pa.int64()))})

    parts = blocks.mapInArrow(add, SUMS).select(
        "cluster", F.posexplode(F.concat(F.array("n", "inertia"), "sums")).alias("at", "x"))
    total = np.zeros((count, size + 2), np.int64)
    for row in parts.groupBy("cluster", "at").agg(F.sum("x").alias("x")).collect():
        total[row["cluster"], row["at"]] = row["x"]
    return total[:, 0], total[:, 1], total[:, 2:]


def cluster_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                    size: int = 64, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Each vector's ``cluster`` and squared ``distance`` to its centroid, with totals.

    A vector counts if it has exactly ``size`` components and none is NULL,
    non-finite or ``TOO_LARGE``; its components become whole numbers.  The
    centroids start as the vectors whose ``seed:id`` has the smallest SHA-256
    (a NULL id comes last) and move to the mean, rounded down, of their vectors
    in each of the ``rounds``; one without vectors stays.  Of equally near
    centroids the first wins.  Returns one row for each vector that counts:
    ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all), and ``centroid_sha256``
    of the centroid's components joined by commas.  Repeated rows count each
    time, other columns are ignored, and an empty table gives an empty result.
    With fewer vectors than ``clusters`` there are as many centroids as vectors.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    kept = (vectors.select(vectors[vec_id].alias("vec_id"), vectors[embedding].alias("vector"))
            .where((F.size("vector") == size) & F.forall("vector", lambda x: F.coalesce(
                F.abs(x) < TOO_LARGE, F.lit(False)))))
    result = T.StructType([
        T.StructField("vec_id", kept.schema["vec_id"].dataType), T.StructField("cluster", T.IntegerType()),
        *(T.StructField(name, T.LongType()) for name in ("distance", "cluster_inertia", "inertia")),
        T.StructField("centroid_sha256", T.StringType())])
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(name.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], result)
    centroids = _whole(np.array([row["vector"] for row in first]))

    blocks = _blocks(kept, size)
    for _ in range(rounds):
        n, _, sums = _summed(blocks, centroids)
        centroids = np.where(n[:, None] > 0, sums // np.maximum(n, 1)[:, None], centroids)
    _, inertia, _ = _summed(blocks, centroids)
    digests = pa.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
                        for c in centroids.tolist()])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, cluster, distance in _assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(cluster, pa.int32()), pa.array(distance), pa.array(inertia[cluster]),
                    pa.array(np.full(len(cluster), inertia.sum())), digests.take(pa.array(cluster))],
                    names=result.fieldNames())

    return blocks.mapInArrow(assign, result)
