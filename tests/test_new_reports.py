"""Nested records, spelling pairs, graph cores, fixed clusters and the release cube against plain versions."""

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from trackstats import jobs
from trackstats.functions import genre_family
from trackstats.operators.graph import core_numbers
from trackstats.operators.spelling import close_texts
from trackstats.plans import artists, clusters, cube, records
from trackstats.schemas import AUDIO_FEATURES, RAW_TRACK_COLUMNS, RAW_TRACKS_SCHEMA


def raw(spark, rows):
    """Made-up export rows given as dicts of the columns they fill."""
    return spark.createDataFrame([tuple(row.get(c) for c in RAW_TRACK_COLUMNS) for row in rows], RAW_TRACKS_SCHEMA)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def spelt_wrong(rng, text, changes):
    for _ in range(changes):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "e", "é", "世"]) + text[at + rng.randrange(2) :]
    return text


def names():
    rng = random.Random(4)
    words = ["mona", "rio", "the", "kings", "of", "sé", "bel", "duo", "世界", "trio"]
    base = [" ".join(rng.choices(words, k=k)) for k in (1, 1, 2, 2, 3, 4, 12, 13, 14, 14, 15, 25) for _ in range(3)]
    near = [spelt_wrong(rng, text, changes) for text in base for changes in (1, 2, 2, 3)]
    return sorted({*base, *near, "", "a", "b", "ab", "ba"})


def test_close_texts_equal_comparing_all_pairs(spark):
    texts = names()
    want = set()
    for a, b in itertools.combinations(texts, 2):
        if abs(len(a) - len(b)) <= 2 and edits(a, b) <= (1 if min(len(a), len(b)) < 8 else 2):
            want.add((a, b, edits(a, b)))
    assert {len(a) > 60 for a, *_ in want} == {True, False}
    got = [tuple(r) for r in close_texts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]
    assert sorted(got) == sorted(want)


def test_misspelt_names_carry_the_tracks_of_each_spelling(spark):
    credits = [("t1", "The  Kings"), ("t1", "The  Kings"), ("t2", "The  Kings"), ("t2", "the kings "), ("t3", "The Kinks"), ("t4", None)]
    found = artists.misspelt_artist_names(raw(spark, [{"id": i, "artist_name": n} for i, n in credits]))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("The  Kings", "The Kinks", 1, 2, 1),
        ("The  Kings", "the kings ", 0, 2, 1),
        ("The Kinks", "the kings ", 1, 1, 1),
    ]


def peeled(neighbours):
    """Core numbers by taking away the node with the fewest neighbours, again and again."""
    left, core, depth = {n: set(others) for n, others in neighbours.items()}, {}, 0
    while left:
        node = min(left, key=lambda n: len(left[n]))
        depth = max(depth, len(left[node]))
        core[node] = depth
        for other in left.pop(node):
            left[other].discard(node)
    return core


def test_cores_equal_peeling(spark):
    rng = random.Random(7)
    neighbours = {f"n{i:03d}": set() for i in range(120)}
    crowd = sorted(neighbours)[:14]
    pairs = {(a, b) for a, b in itertools.combinations(crowd, 2) if rng.random() < 0.8}
    pairs |= {tuple(sorted(rng.sample(sorted(neighbours)[:110], 2))) for _ in range(150)}
    pairs |= {("n000", n) for n in sorted(neighbours)[1:100]}
    for a, b in pairs:
        neighbours[a].add(b)
        neighbours[b].add(a)
    nodes = spark.createDataFrame([(n,) for n in neighbours], "node string")
    edge_rows = [*pairs, ("n001", "n000"), ("n005", "n005")]
    got = {r["node"]: (r["degree"], r["core"]) for r in core_numbers(nodes, spark.createDataFrame(edge_rows, "src string, dst string")).collect()}
    cores = peeled(neighbours)
    assert got == {n: (len(neighbours[n]), cores[n]) for n in neighbours}


def test_collaboration_cores_of_the_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    credited = defaultdict(set)
    for row in jobs.read_raw_tracks(spark, data_dir).select("id", "artist_name").where("artist_name IS NOT NULL").collect():
        credited[row[0]].add(row[1])
    neighbours = {name: set() for together in credited.values() for name in together}
    for together in credited.values():
        for name in together:
            neighbours[name] |= together - {name}
    cores = peeled(neighbours)
    got = {r[0]: (r[1], r[2]) for r in jobs.artist_collaboration_cores(spark, data_dir).collect()}
    assert got == {n: (len(neighbours[n]), cores[n]) for n in neighbours}


def test_a_record_holds_thousands_of_credits(spark):
    rows = [{"id": "t", "track_name": "song", "artist_name": f"a{k:05d}", "genre_id": g, "followers": k} for k in range(4000) for g in ("x", "b", None)]
    rows += [{"id": "t", "popularity": 4}, {"id": "t", "popularity": 3}, {"id": "u"}]
    got = {r["id"]: r for r in records.track_records(raw(spark, rows)).collect()}
    assert (got["t"]["track_name"], got["t"]["popularity"], got["u"]["artists"]) == ("song", 3, [])
    assert [tuple(a) for a in got["t"]["artists"]] == [(f"a{k:05d}", None, k, ["b", "x"]) for k in range(4000)]


def plain_clusters(profiles, k=8):
    ids, points = [p[0] for p in profiles], np.array([p[1:] for p in profiles])
    deviation = points.std(axis=0)
    scaled = (points - points.mean(axis=0)) / np.where(deviation == 0, 1, deviation)
    seen, centres = set(), []
    for i in range(len(ids)):
        if tuple(points[i]) not in seen and len(centres) < k:
            seen.add(tuple(points[i]))
            centres.append(scaled[i])
    centres, moved = np.array(centres), np.inf
    while moved > 0.01:
        nearest = ((scaled[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        after = np.array([scaled[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        moved, centres = np.sqrt(((after - centres) ** 2).sum(axis=1)).max(), after
    apart = np.sqrt(((scaled[:, None] - centres) ** 2).sum(axis=2))
    return {i: (int(c), d) for i, c, d in zip(ids, apart.argmin(axis=1), apart.min(axis=1))}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", None])
def test_fixed_clusters_equal_a_numpy_version(spark, data_root, folder):
    if folder:
        table = jobs.read_raw_tracks(spark, os.path.join(data_root, folder))
    else:  # made-up tracks with two profiles, one feature being constant
        same, other = dict.fromkeys(AUDIO_FEATURES, 0.5), {**dict.fromkeys(AUDIO_FEATURES, 0.1), "valence": 0.5}
        table = raw(spark, [{"id": f"t{i}", **(other if i % 3 else same)} for i in range(10)])
    found = clusters.track_feature_clusters_fixed(table)
    want = plain_clusters(sorted(tuple(r) for r in clusters.audio_profiles(table).collect()))
    got = {r["id"]: (r["cluster"], r["distance"]) for r in found.collect()}
    assert got.keys() == want.keys()
    assert all(got[i][0] == c and abs(got[i][1] - d) < 1e-9 for i, (c, d) in want.items())


def test_no_tracks_give_no_clusters(spark):
    assert clusters.track_feature_clusters_fixed(raw(spark, [])).count() == 0


def exact_cube(rows):
    groups = defaultdict(list)
    for row in rows:
        for size in range(4):
            for subset in itertools.combinations(range(3), size):
                by = ",".join(cube.DIMENSIONS[i] for i in subset)
                groups[(by, *(row[i] if i in subset else None for i in range(3)))].append(row[3:])
    return {
        key: (
            len(inside),
            len({(a, b) for _, a, b in inside if a is not None and b is not None}),
            len({i for i, *_ in inside}),
            len({a for _, a, _ in inside if a is not None}),
        )
        for key, inside in groups.items()
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_subtotal_is_within_its_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    table = jobs.read_raw_tracks(spark, data_dir).where("valence IS NOT NULL")
    year = "year(timestamp_millis(release_date))"
    rows = table.select("id", "artist_name", "album_name", "album_type", "genre_id", "release_date")
    spans = rows.withColumn("family", genre_family(rows["genre_id"])).selectExpr(
        f"{year} AS y", "album_type", "coalesce(family, 'unknown') AS family", "id", "artist_name", "album_name"
    )
    want = exact_cube([tuple(r) for r in spans.collect()])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.release_cube(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for key, exact in want.items():
        assert got[key][0] == exact[0], key
        assert all(abs(g - e) <= max(1, 0.05 * e) for g, e in zip(got[key], exact)), (key, got[key], exact)


def test_later_exports_are_added_without_counting_again(spark, tmp_path):
    row = {"valence": 0.5, "album_type": "album", "album_name": "x", "artist_name": "a"}
    first = [{**row, "id": f"t{i}"} for i in range(50)]
    second = [{**row, "id": f"t{i}", "artist_name": "b"} for i in range(25, 75)]
    for export, rows in (("one", first), ("two", second), ("two", second)):
        cube.store_cells(cube.release_cells(raw(spark, rows)), str(tmp_path), export)
    total = cube.release_cube(spark.read.parquet(str(tmp_path))).where("grouped_by = ''").first()
    assert tuple(total)[4:] == (100, 2, 75, 2)


def test_reissued_songs_are_counted_without_a_copy_of_each_row_per_count(spark):
    day = 86_400_000
    rows = [
        {"id": "a", "track_name": "Song", "album_name": "First", "release_date": 400 * day},
        {"id": "a", "track_name": " SONG ", "album_name": "First", "release_date": 400 * day},
        {"id": "a", "track_name": "song", "album_name": "Again", "release_date": 400 * day},
        {"id": None, "track_name": "song", "album_name": "", "release_date": None},
        {"id": "b", "track_name": "song", "album_name": "Live", "release_date": 800 * day},
        {"id": "b", "track_name": "song", "album_name": None, "release_date": 0},
        {"id": "c", "track_name": "Undated", "album_name": "Two", "release_date": None},
        {"id": "c", "track_name": "Undated", "album_name": "One", "release_date": None},
        {"id": None, "track_name": "Nameless", "album_name": "One", "release_date": 0},
        {"id": None, "track_name": "Nameless", "album_name": "Two", "release_date": -day},
        {"id": "d", "track_name": "Once", "album_name": "One", "release_date": 0},
        {"id": "e", "track_name": "Once", "album_name": "One", "release_date": 0},
        {"id": "f", "track_name": "  ", "album_name": "One", "release_date": 0},
        {"id": "f", "track_name": "  ", "album_name": "Two", "release_date": 0},
    ]
    songs = artists.reissued_songs(raw(spark, [{"artist_name": "Duo", **row} for row in rows]))
    assert {tuple(r) for r in songs.collect()} == {
        ("Duo", "song", 4, 2, 1971, 1972, "Again"),
        ("Duo", "undated", 2, 1, None, None, "One"),
        ("Duo", "nameless", 2, 0, 1969, 1970, "Two"),
    }
    plan = artists.reissued_songs(raw(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and plan.count("Exchange hashpartitioning") == 3
