"""Approximate k nearest neighbours by Euclidean distance, at a recall that is measured.

The exact search compares each vector with its own leaf of a k-d partition, and then with every other
leaf that its k-th distance reaches. Most of those leaves are barely touched and hold no neighbour.
Here only leaves within a share of that distance are visited. The recall is measured on a bounded sample
of vectors, whose true neighbours come from comparing them with all others; when it falls short, the
share is raised, up to the exact search.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.operators.neighbours import nearest_vectors
from trackstats.sources.scratch import RunTables

# Shares of the known k-th distance within which leaves are visited, tried in turn.
WITHIN = (0.5, 0.7, 1.0)


def nearest_rows(points: np.ndarray, others: np.ndarray, k: int, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and exact distances of the ``k`` nearest ``others`` of every point, in no order.

    Pairs where ``same`` holds are left out. A matrix product chooses the rows, so its rounding can
    only exchange neighbours whose distances differ by less than about 1e-7.
    """
    squares = (others**2).sum(axis=1)[None, :] - 2 * (points @ others.T)
    squares[same] = np.inf
    chosen = np.argpartition(squares, k - 1, axis=1)[:, :k] if k < len(others) else np.argsort(squares, axis=1)[:, :k]
    apart = np.sqrt(((points[:, None, :] - others[chosen]) ** 2).sum(axis=2))
    apart[np.isinf(np.take_along_axis(squares, chosen, axis=1))] = np.inf
    return chosen, apart


def true_reach(vectors: DataFrame, columns: Sequence[str], k: int, sample_rows: int) -> DataFrame:
    """(key, reach): the exact distance to the k-th nearest other vector, for a sample of vectors.

    About ``sample_rows`` vectors are drawn by a hash of the key. Each task compares them with its own
    vectors and passes on the k smallest distances.
    """
    share = min(1.0, sample_rows / vectors.count())
    drawn = vectors.where(F.pmod(F.xxhash64("key"), F.lit(1 << 40)) <= int(share * (1 << 40))).toPandas()
    points, keys = drawn[list(columns)].to_numpy("float64"), drawn["key"].to_numpy()

    def smallest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.full((len(points), k), np.inf)
        for frame in frames:
            for start in range(0, len(frame), 4096):
                block = frame.iloc[start : start + 4096]
                same = np.zeros((len(points), len(block)), bool)
                own = pd.Index(keys).get_indexer(block["key"])
                same[own[own >= 0], np.flatnonzero(own >= 0)] = True
                _, apart = nearest_rows(points, block[list(columns)].to_numpy("float64"), k, same)
                best = np.sort(np.concatenate([best, apart], axis=1), axis=1)[:, :k]
        yield pd.DataFrame({"key": keys, "best": list(best)})

    parts = vectors.mapInPandas(smallest, f"key {vectors.schema['key'].dataType.simpleString()}, best array<double>")
    best = F.array_sort(F.flatten(F.collect_list("best")))
    return parts.groupBy("key").agg(F.element_at(best, k).alias("reach"))


def measured_recall(found: DataFrame, reach: DataFrame, k: int) -> float:
    """Share of the k neighbours of each sampled vector that are no further than its k-th nearest."""
    hits = F.size(F.filter("near", lambda n: n["distance"] <= F.col("reach") * (1 + 1e-12)))
    known = reach.where("reach < double('inf')")
    return (found.join(F.broadcast(known), "key").agg(F.sum(hits)).first()[0] or 0) / max(k * known.count(), 1)


def approximate_neighbours(
    vectors: DataFrame,
    columns: Sequence[str],
    k: int,
    recall: float = 0.97,
    leaf_size: int = 2000,
    part_rows: int | None = None,
    trees: int | None = None,
    sample_rows: int = 2000,
) -> DataFrame:
    """(key, neighbour, distance): about the ``k`` nearest other vectors of every vector.

    ``vectors`` has a unique ``key`` and the coordinate ``columns``, no two rows alike; whole numbers as
    keys take the least room.
    Every vector has k neighbours (all others, when there are fewer), and the measured share of true ones
    is at least ``recall``. Distances are exact. ``part_rows`` and ``trees`` are still accepted but change
    nothing, since one tree serves all vectors.
    """
    leaf_size = max(leaf_size, 2 * (k + 1))
    tables = RunTables(vectors.sparkSession, "approximate-neighbours")
    vectors, _ = tables.write(vectors.select("key", *columns), "vectors")
    most = min(k, vectors.count() - 1)
    if most < 1:
        return vectors.limit(0).select("key", F.col("key").alias("neighbour"), F.lit(0.0).alias("distance"))
    reach, _ = tables.write(true_reach(vectors, columns, most, sample_rows), "reach")
    nearest = F.slice(F.array_sort(F.collect_list(F.struct("distance", "neighbour"))), 1, most)
    for within in WITHIN:
        near = nearest_vectors(vectors, columns, most, leaf_size, within=within)
        found, path = tables.write(near.groupBy("key").agg(nearest.alias("near")), "found")
        if within == WITHIN[-1] or measured_recall(found, reach, most) >= recall:
            break
        tables.remove(path)
    return found.select("key", F.explode("near").alias("near")).select("key", "near.neighbour", "near.distance")
