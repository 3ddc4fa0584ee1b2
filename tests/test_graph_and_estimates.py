"""Graph scores against an exact linear solve; estimates against exact counts within their bounds."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackstats import jobs
from trackstats.operators.graph import connected_components, random_walk_scores
from trackstats.operators.sketches import heavy_hitters
from trackstats.plans import artists, prepare


def _exact_scores(names, pairs, damping=0.85):
    index = {n: i for i, n in enumerate(names)}
    n = len(names)
    adjacency = np.zeros((n, n))
    for a, b in pairs:
        if a != b:
            adjacency[index[a], index[b]] = adjacency[index[b], index[a]] = 1.0
    degree = adjacency.sum(axis=1)
    walk = np.zeros((n, n))
    for j in range(n):
        walk[:, j] = adjacency[:, j] / degree[j] if degree[j] else 1.0 / n
    system = np.eye(n) - damping * walk
    return dict(zip(names, np.linalg.solve(system, np.full(n, (1 - damping) / n))))


def test_scores_on_small_graph_with_isolated_nodes(spark):
    names = ["a", "b", "c", "d", "e", "lonely"]
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("a", "b")]
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    edges = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.node: r.score for r in random_walk_scores(nodes, edges).collect()}
    want = _exact_scores(names, pairs)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for name in names:
        assert math.isclose(got[name], want[name], rel_tol=1e-6)


def test_components_on_small_graph(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "node string")
    edges = spark.createDataFrame([("f", "e"), ("e", "d"), ("b", "a"), ("g", "g")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "c", "d": "d", "e": "d", "f": "d", "g": "g"}


def test_collaboration_rank_matches_exact_solve(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    raw = jobs.read_raw_tracks(spark, data_dir)
    names = [r[0] for r in raw.where(F.col("artist_name").isNotNull()).select("artist_name").distinct().collect()]
    pairs = [(r.artist_a, r.artist_b) for r in artists.artist_collaborations(raw).collect()]
    want = _exact_scores(names, pairs)
    got = {r.artist_name: r.score for r in jobs.artist_collaboration_rank(spark, data_dir).collect()}
    assert set(got) == set(want)
    for name, score in want.items():
        assert math.isclose(got[name], score, rel_tol=1e-6)


@pytest.fixture(scope="module")
def catalogue(spark, data_root):
    raw = jobs.read_raw_tracks(spark, os.path.join(data_root, "sf0.01"))
    return raw, prepare.clean_tracks(raw)


def _valid_quantile(values, q, v):
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return v in values and below >= math.ceil(q * n - 0.01 * n) and above >= math.ceil((1 - q) * n - 0.01 * n)


def test_heavy_hitters_of_few_values(spark):
    rows = [("b",)] * 3 + [("a",)] * 5 + [("c",), (None,), (None,)]
    values = spark.createDataFrame(rows, "word string")
    assert dict(heavy_hitters(values, "word", 1, 0.001, 10).collect()) == {"a": 5}
    assert dict(heavy_hitters(values, "word", 5, 0.001, 10).collect()) == {"a": 5, "b": 3, "c": 1}
    assert heavy_hitters(values.limit(0), "word", 1, 0.001, 10).count() == 0
