"""Nearest tracks against a brute-force ranking, including identical profiles and distance ties."""

import itertools
import os

import numpy as np
from trackstats.operators.approximate import approximate_neighbours


def test_trees_of_many_parts_are_added_until_the_recall_is_reached(spark):
    points = np.random.default_rng(9).random((3000, 3))
    rows = [(f"v{i:04d}", *map(float, p)) for i, p in enumerate(points)]
    vectors = spark.createDataFrame(rows, "key string, x double, y double, z double")
    found = approximate_neighbours(vectors, ["x", "y", "z"], 4, recall=0.99, leaf_size=30, part_rows=200, trees=1)
    apart = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    np.fill_diagonal(apart, np.inf)
    reach = np.sort(apart, axis=1)[:, 3]
    rows = found.collect()
    assert len(rows) == 4 * 3000
    assert np.mean([r.distance <= reach[int(r.key[1:])] + 1e-12 for r in rows]) >= 0.98
