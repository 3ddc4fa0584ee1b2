"""K-means over integer vectors with zone maps along a Hilbert curve.

The vectors are sorted along a Hilbert curve and stored in blocks with the least and greatest value
of every component. How near a centroid can come to that box tells which centroids may be nearest to
any vector of the block; only these are compared with its vectors, exactly. Neighbours on the curve
are close together, so boxes stay small where the vectors form groups.

Assignments and centroids are exact integers, so the result depends neither on how the rows are
partitioned nor on the order in which tasks end. Vectors of another length, or with a missing or
non-finite component, are left out; other columns are ignored. Repeated rows are vectors like any
others. With fewer vectors than clusters, each starts one; an empty table gives empty results.
Scaled components are held within +-2 ** 27, so that a squared distance always fits 64 bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.sources.scratch import RunTables

LARGEST = 2.0**27
EXACT_IN_DOUBLE = 2**53


def integer_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """vec_id and floor(scale * component) of the vectors with ``size`` finite components."""
    whole = (F.size("embedding") == size) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    scaled = F.transform(
        "embedding",
        lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * scale))).cast("int"),
    )
    return vectors.where(whole).select("vec_id", scaled.alias("vector"))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of cell numbers below 2 ** ``bits``.

    Rows of d numbers give keys of d * bits bits, at most 63. Cells at neighbouring positions differ
    by one in a single component.
    """
    axes = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        # turn the sub-cubes of this level so that each starts where the one before ends
        low_bits = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & low_bits)
            axis ^= swapped
            axes[0] ^= np.where(upper, low_bits, swapped)
    for before, axis in zip(axes[:-1], axes[1:]):
        axis ^= before
    flips = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= flips
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    return keys


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _spread(vectors: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of every component, over all vectors."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, size))
        for batch in batches:
            matrix = _matrix(batch["vector"], size).astype(float)
            total += np.stack([np.full(size, len(matrix)), matrix.sum(axis=0), (matrix**2).sum(axis=0)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size)), *(pa.array(row) for row in total)], names=["component", "n", "x", "xx"]
        )

    parts = vectors.select("vector").mapInArrow(sums, "component long, n double, x double, xx double")
    rows = parts.groupBy("component").agg(F.sum("n"), F.sum("x"), F.sum("xx")).orderBy("component").collect()
    _, n, x, xx = np.array([tuple(r) for r in rows], float).reshape(-1, 4).T
    mean = x / np.maximum(n, 1)
    return mean, np.sqrt(np.maximum(xx / np.maximum(n, 1) - mean**2, 0))


def curve_blocks(
    vectors: DataFrame, size: int, block_rows: int, curve_components: int = 15, curve_bits: int = 4
) -> DataFrame:
    """Blocks of up to ``block_rows`` vectors in Hilbert order, with the box around each.

    The curve runs through the ``curve_components`` components that vary most, each cut into
    2 ** ``curve_bits`` cells. Equal keys are ordered by vec_id, so one very common vector spreads
    over as many tasks and blocks as its number asks for.
    """
    mean, deviation = _spread(vectors, size)
    chosen = np.argsort(-deviation, kind="stable")[:curve_components]
    cells = 1 << curve_bits
    start, width = (mean - 2 * deviation)[chosen], np.maximum(4 * deviation[chosen] / cells, 1e-9)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = np.floor((_matrix(batch["vector"], size)[:, chosen] - start) / width)
            keys = hilbert_keys(np.clip(position, 0, cells - 1), curve_bits)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(keys)], names=["vec_id", "vector", "position"]
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch["vector"], size).astype(np.int32)
            starts = np.arange(0, len(matrix), block_rows)
            ends = np.append(starts[1:], len(matrix))
            offsets = pa.array(np.append(starts, len(matrix)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(offsets, batch["vec_id"]),
                    pa.array([matrix[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    pa.array(list(np.minimum.reduceat(matrix, starts)), pa.list_(pa.int32())),
                    pa.array(list(np.maximum.reduceat(matrix, starts)), pa.list_(pa.int32())),
                ],
                names=["vec_ids", "vectors", "low", "high"],
            )

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    placed = vectors.mapInArrow(place, f"vec_id {id_type}, vector array<int>, position long")
    ordered = placed.repartitionByRange("position", "vec_id").sortWithinPartitions("position", "vec_id")
    return ordered.select("vec_id", "vector").mapInArrow(
        cut, f"vec_ids array<{id_type}>, vectors binary, low array<int>, high array<int>"
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centroid."""
    most = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0))
    if int(most) ** 2 * 4 * points.shape[1] < EXACT_IN_DOUBLE:
        a, b = points.astype(float), centroids.astype(float)
        squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
        return squares.astype(np.int64)
    return np.stack([((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)


def candidates(points: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of all centroids that can be nearest to a point of the block within ``low`` to ``high``.

    No point is further from its nearest centroid than from the one nearest to the middle of the box,
    so a centroid whose distance to the box exceeds the greatest of those distances is out.
    """
    outside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    guess = np.argmin(((2 * centroids - low - high) ** 2).sum(axis=1))
    reach = squared_distances(points, centroids[guess : guess + 1]).max()
    return np.flatnonzero((outside**2).sum(axis=1) <= reach)


def nearest(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: its ids, its vectors, and each one's nearest centroid and squared distance."""
    for batch in batches:
        for ids, raw, low, high in zip(*(batch[name] for name in ("vec_ids", "vectors", "low", "high"))):
            points = np.frombuffer(raw.as_buffer(), np.int32).reshape(-1, centroids.shape[1]).astype(np.int64)
            box = [np.array(side.values, np.int64) for side in (low, high)]
            some = candidates(points, *box, centroids)
            distances = squared_distances(points, centroids[some])
            first = distances.argmin(axis=1)
            yield ids.values, points, some[first], distances[np.arange(len(points)), first]


def _totals(blocks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Size, component sums and summed distance of every cluster."""
    k, size = centroids.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 2), object)
        for _, points, cluster, distance in nearest(batches, centroids):
            for number in np.unique(cluster):
                inside = cluster == number
                row = [int(inside.sum()), *points[inside].sum(axis=0).tolist(), sum(distance[inside].tolist())]
                total[number] += np.array(row, object)
        used = np.flatnonzero(total[:, 0] > 0)
        clusters, fields = np.repeat(used, size + 2), np.tile(np.arange(size + 2), len(used))
        values = pa.array([str(v) for v in total[used].ravel()], pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array(clusters), pa.array(fields), values], names=["cluster", "field", "value"]
        )

    parts = blocks.mapInArrow(partial, "cluster long, field long, value string")
    summed = parts.groupBy("cluster", "field").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    table = np.zeros((k, size + 2), object)
    for row in summed.collect():
        table[row["cluster"], row["field"]] = int(row["value"])
    return table[:, 0], table[:, 1:-1], table[:, -1].tolist()


@dataclass
class Clusters:
    """Assignments (vec_id, cluster, distance) and one row a cluster: its number, size, summed distance
    (inertia), that of all clusters (total_inertia) and centroid.

    The assignments are read from a table in the session's checkpoint folder that stays there.
    """

    assignments: DataFrame
    centroids: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    k: int = 16,
    iterations: int = 3,
    size: int = 64,
    scale: int = 64,
    seed: int = 1,
    block_rows: int = 512,
) -> Clusters:
    """Cluster ``vectors`` (vec_id, embedding) after turning each component x into floor(scale * x).

    The ``k`` vectors whose ids hash lowest with ``seed`` are the first centroids, in that order.
    Each iteration assigns every vector to the nearest centroid, the first of equally near ones,
    and moves every centroid that has vectors to their mean, rounded down. A last assignment follows.
    Vectors without vec_id are assigned too, but start a centroid only when too few others are there.
    """
    spark = vectors.sparkSession
    whole = integer_vectors(vectors, size, scale)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    drawn = whole.select(F.coalesce(digest, F.lit("without id")).alias("drawn"), "vector")
    # gathered by a task, as the driver would get ``k`` rows from every partition
    first = drawn.orderBy("drawn", "vector").limit(k).agg(F.array_sort(F.collect_list(F.struct("drawn", "vector"))))
    centroids = np.array([r["vector"] for r in first.first()[0]], np.int64).reshape(-1, size)
    blocks, _ = RunTables(spark, "vector-blocks").write(curve_blocks(whole, size, block_rows), "blocks")
    for _ in range(iterations):
        sizes, sums, _ = _totals(blocks, centroids)
        for cluster in np.flatnonzero(sizes > 0):
            centroids[cluster] = sums[cluster] // sizes[cluster]
    sizes, _, inertia = _totals(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in nearest(batches, centroids):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
            )

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    assignments = blocks.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long")
    rows = [(c, int(sizes[c]), Decimal(inertia[c]), Decimal(sum(inertia)), centroids[c].tolist()) for c in range(len(centroids))]
    schema = "cluster int, size long, inertia decimal(38,0), total_inertia decimal(38,0), centroid array<long>"
    return Clusters(assignments, spark.createDataFrame(rows, schema))
