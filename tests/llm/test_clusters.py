"""Clusters of vectors against plain integer k-means, on made-up vectors."""

import hashlib
import itertools
import math
import random

import numpy as np
import pytest

from trackstats.llm import clusters, queries

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector int"


def vectors():
    rng = random.Random(2)
    centres = [[rng.gauss(0, 0.3) for _ in range(64)] for _ in range(7)]
    rows = [[x + rng.gauss(0, 0.05) for x in rng.choice(centres)] for _ in range(900)]
    rows += [rows[0]] * 300
    odd = [None, [], rows[1][:63], [*rows[2], 0.0], [None, *rows[3][1:]], [math.nan, *rows[4][1:]], [math.inf, *rows[5][1:]]]
    return [(k * 5, v, "x", 1) for k, v in enumerate([*rows, *odd])]


def plain_clusters(rows, k=16):
    kept = [
        (i, [math.floor(64 * float(np.float32(x))) for x in v])
        for i, v, *_ in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(3):
        found = assign()
        for n in range(len(centroids)):
            members = [v for (_, v), (_, c) in zip(kept, found) if c == n]
            if members:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    found = assign()
    inertia = [sum(d for d, c in found if c == n) for n in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, c, d, inertia[c], sum(inertia), digests[c]) for (i, _), (d, c) in zip(kept, found)}


@pytest.mark.parametrize("count", [None, 5, 1])
def test_clusters_equal_plain_k_means(spark, folder, count):
    rows = vectors()[:count]
    result = queries.clustered_vectors(spark, folder(embeddings=(rows, SCHEMA)))
    assert dict(result.dtypes) == {
        "vec_id": "bigint", "cluster": "int", "distance": "bigint",
        "cluster_inertia": "bigint", "inertia": "bigint", "centroid_sha256": "string",
    }
    assert {tuple(r) for r in result.collect()} == plain_clusters(rows)


def test_no_vectors_give_no_rows(spark, folder):
    assert queries.clustered_vectors(spark, folder(embeddings=([], SCHEMA))).count() == 0


def test_repeated_rows_missing_ids_and_huge_components_are_clustered(spark):
    rows = [(1, [0.5] * 64, "", 0)] * 4 + [(None, [-3e38] * 64, "", 0), (2, [3e38] * 64, "", 0)]
    found = clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=2)
    assert found.assignments.count() == 6
    assert found.centroids.selectExpr("sum(size)").first()[0] == 6


@pytest.mark.parametrize(("components", "bits"), [(2, 4), (3, 3), (5, 2), (4, 1)])
def test_neighbours_on_the_curve_are_neighbouring_cells(components, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=components)))
    keys = clusters.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_candidates_hold_every_nearest_centroid_and_leave_out_far_ones():
    rng = np.random.default_rng(4)
    left_out = 0
    for _ in range(200):
        centroids = rng.integers(-50, 50, (12, 3))
        points = rng.integers(-50, 50, 3) + rng.integers(-4, 5, (20, 3))
        some = clusters.candidates(points, points.min(axis=0), points.max(axis=0), centroids)
        all_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert set(np.nonzero(all_distances == all_distances.min(axis=1)[:, None])[1]) <= set(some)
        left_out += 12 - len(some)
    assert left_out > 1000


def test_distances_stay_exact_for_large_components():
    points = np.array([[2**27, -(2**27)], [3, 4]])
    assert clusters.squared_distances(points, np.array([[-(2**27), 2**27 - 1]])).tolist() == [
        [2**56 + (2**28 - 1) ** 2],
        [(2**27 + 3) ** 2 + (2**27 - 5) ** 2],
    ]
