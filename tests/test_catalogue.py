"""Snapshot merging on hand-built rows: newest wins, deletes remove, repeats collapse, cut-off holds."""

import datetime

from trackstats.plans import catalogue
from trackstats.schemas import RAW_TRACK_COLUMNS, RAW_TRACKS_SCHEMA, TRACK_UPDATES_SCHEMA

UTC = datetime.timezone.utc


def _row(track, title):
    values = {c: None for c in RAW_TRACK_COLUMNS}
    values.update(id=track, track_name=title)
    return tuple(values[c] for c in RAW_TRACK_COLUMNS)


def _update(track, title, kind, exported, received):
    return _row(track, title) + (kind, exported, received)


def _at(day):
    return datetime.datetime(2024, 3, day, tzinfo=UTC)


def test_merge_rules(spark):
    raw = spark.createDataFrame(
        [_row("t1", "old"), _row("t1", "old"), _row("t2", "old"), _row("t3", "old"), _row("t6", "kept"), _row("t6", "kept")],
        RAW_TRACKS_SCHEMA,
    )
    late = datetime.datetime(2024, 5, 1, tzinfo=UTC)
    updates = spark.createDataFrame(
        [
            # t1: newest snapshot (day 5) arrives before an older one (day 3); repeats collapse
            _update("t1", "new", "upsert", _at(5), _at(6)),
            _update("t1", "new", "upsert", _at(5), _at(6)),
            _update("t1", "older", "upsert", _at(3), _at(20)),
            # t2: deleted by its newest snapshot
            _update("t2", "x", "upsert", _at(1), _at(1)),
            _update("t2", None, "delete", _at(2), _at(2)),
            # t3: only a change after the cut-off
            _update("t3", "after", "upsert", late, late),
            # t4: a new track with two rows in one snapshot
            _update("t4", "a", "upsert", _at(4), _at(4)),
            _update("t4", "b", "upsert", _at(4), _at(4)),
            # t5: a delete tied with an upsert at the same instant removes the track
            _update("t5", "y", "upsert", _at(7), _at(7)),
            _update("t5", None, "delete", _at(7), _at(8)),
        ],
        TRACK_UPDATES_SCHEMA,
    )
    merged = sorted((r.id, r.track_name) for r in catalogue.apply_updates(raw, updates).collect())
    assert merged == [("t1", "new"), ("t3", "after"), ("t4", "a"), ("t4", "b"), ("t6", "kept"), ("t6", "kept")]
    cut = datetime.datetime(2024, 4, 1, tzinfo=UTC)
    as_of = sorted((r.id, r.track_name) for r in catalogue.apply_updates(raw, updates, cut).collect())
    assert as_of == [("t1", "new"), ("t3", "old"), ("t4", "a"), ("t4", "b"), ("t6", "kept"), ("t6", "kept")]


def test_batched_merge_ends_like_the_batch_merge(spark):
    from pyspark.sql import functions as F

    from trackstats.streaming import catalogue as streaming

    raw = spark.createDataFrame([_row("t1", "old"), _row("t1", "old"), _row("t2", "old")], RAW_TRACKS_SCHEMA)
    rows = [
        _update("t1", "new", "upsert", _at(5), _at(6)),
        _update("t2", "x", "upsert", _at(1), _at(7)),
        _update("t1", "new", "upsert", _at(5), _at(8)),
        _update("t2", None, "delete", _at(2), _at(9)),
        _update("t1", "older", "upsert", _at(3), _at(10)),
        _update("t3", "a", "upsert", _at(4), _at(11)),
        _update("t3", "b", "upsert", _at(4), _at(12)),
        _update("t2", "back", "upsert", _at(1), _at(13)),
    ]
    updates = spark.createDataFrame(rows, TRACK_UPDATES_SCHEMA)
    want = sorted(tuple(r) for r in catalogue.apply_updates(raw, updates).collect())
    state = streaming.initial_state(raw)
    for start in range(0, len(rows), 3):
        batch = updates.where(F.col("received_at").between(rows[start][-1], rows[min(start + 2, len(rows) - 1)][-1]))
        state = streaming.merge_snapshots(state, batch)
        state = spark.createDataFrame(state.collect(), state.schema)
    got = sorted(tuple(r) for r in streaming.catalogue_view(state).collect())
    assert got == want
