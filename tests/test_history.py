"""Versions of tracks over time and the review of pending updates, on hand-made and given tables."""

import datetime
import os

import pytest

from tests.helpers import duckdb_rows, same_rows, spark_rows
from trackstats import jobs
from trackstats.plans import catalogue, history
from trackstats.schemas import RAW_TRACK_COLUMNS, TRACK_UPDATES_SCHEMA, RAW_TRACKS_SCHEMA

UTC = datetime.timezone.utc


def at(day, hour=0):
    return datetime.datetime(2024, 1, day, hour, tzinfo=UTC)


def raw(spark, rows):
    full = [tuple({"id": i, **values}.get(c) for c in RAW_TRACK_COLUMNS) for i, values in rows]
    return spark.createDataFrame(full, RAW_TRACKS_SCHEMA)


def updates(spark, rows):
    full = [
        (*(({"id": i, **values}).get(c) for c in RAW_TRACK_COLUMNS), kind, when, at(30))
        for i, kind, when, values in rows
    ]
    return spark.createDataFrame(full, TRACK_UPDATES_SCHEMA)


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up tracks: kept, changed thrice on two days, deleted and back, added, untouched in effect."""
    before = [
        ("kept", {"track_name": "a"}), ("kept", {"track_name": "a"}),
        ("moved", {"popularity": 1, "artist_name": "x"}), ("moved", {"popularity": 1, "artist_name": "y"}),
        ("gone", {"track_name": "g"}),
        ("same", {"energy": 0.0, "artist_name": None}), ("same", {"energy": 0.0, "artist_name": None}),
        ("swap", {"artist_name": "x", "genre_id": "p"}), ("swap", {"artist_name": "y", "genre_id": "q"}),
        ("empty", {"track_name": None}),
    ]
    changes = [
        ("moved", "upsert", at(2, 5), {"popularity": 3, "artist_name": "x"}),
        ("moved", "upsert", at(2, 5), {"popularity": 3, "artist_name": "x"}),
        ("moved", "upsert", at(2, 1), {"popularity": 2, "artist_name": "x"}),
        ("moved", "upsert", at(9), {"popularity": 4, "artist_name": "x"}),
        ("gone", "delete", at(3), {}), ("gone", "upsert", at(1), {"track_name": "h"}),
        ("back", "delete", at(3), {}), ("back", "upsert", at(3), {"track_name": "b"}),
        ("back", "upsert", at(4), {"track_name": "b"}),
        ("same", "upsert", at(5), {"energy": -0.0, "artist_name": None}),
        ("swap", "upsert", at(5), {"artist_name": "x", "genre_id": "q"}),
        ("swap", "upsert", at(5), {"artist_name": "y", "genre_id": "p"}),
        ("empty", "upsert", at(5), {"track_name": ""}),
    ]
    return raw(spark, before).cache(), updates(spark, changes).cache()


def test_versions_follow_one_another(tables):
    versions = history.catalogue_history(*tables).where("id IN ('moved', 'gone', 'back')")
    got = {
        (r["id"], r["popularity"], *(t and t.astimezone(UTC) for t in (r["valid_from"], r["valid_to"])))
        for r in versions.collect()
    }
    assert got == {
        ("back", None, at(4), None),
        ("gone", None, None, at(1)),
        ("gone", None, at(1), at(3)),
        ("moved", 1, None, at(2, 1)),
        ("moved", 2, at(2, 1), at(2, 5)),
        ("moved", 3, at(2, 5), at(9)),
        ("moved", 4, at(9), None),
    }


@pytest.mark.parametrize("moment", [at(1), at(2, 1), at(2, 4), at(3), at(4), at(8), at(28)])
def test_history_read_at_an_instant_is_the_catalogue_then(tables, moment):
    then = history.catalogue_at(history.catalogue_history(*tables), moment)
    assert spark_rows(then) == spark_rows(catalogue.apply_updates(*tables, moment))


def test_changes_for_review(tables):
    got = {r["id"]: tuple(r)[1:] for r in history.catalogue_changes(*tables).collect()}
    assert got == {
        "moved": ("changed", 2, 1, ["popularity", "artist_name"]),
        "gone": ("removed", 1, 0, None),
        "back": ("added", 0, 1, None),
        "swap": ("changed", 2, 2, []),
        "empty": ("changed", 1, 1, ["track_name"]),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_of_the_tables(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    versions = jobs.catalogue_history(spark, data_dir)
    assert same_rows(spark_rows(versions), duckdb_rows(history.CATALOGUE_HISTORY_SQL, data_dir))
    still_open = versions.where("valid_to IS NULL").select(*RAW_TRACK_COLUMNS)
    assert spark_rows(still_open) == duckdb_rows(catalogue.APPLY_TRACK_UPDATES_SQL, data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_of_the_tables_equal_comparing_sets(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)

    def by_id(df):
        tracks = {}
        for row in df.select(*RAW_TRACK_COLUMNS).collect():
            tracks.setdefault(row["id"], set()).add(tuple(row))
        return tracks

    before, after = by_id(jobs.read_raw_tracks(spark, data_dir)), by_id(jobs.apply_track_updates(spark, data_dir))
    want = {}
    for i in before.keys() | after.keys():
        old, new = before.get(i, set()), after.get(i, set())
        if old != new:
            columns = [c for k, c in enumerate(RAW_TRACK_COLUMNS) if {r[k] for r in old} != {r[k] for r in new}]
            kind = "changed" if old and new else "added" if new else "removed"
            want[i] = (kind, len(old), len(new), columns if kind == "changed" else None)
    assert {r["id"]: tuple(r)[1:] for r in jobs.catalogue_changes(spark, data_dir).collect()} == want
