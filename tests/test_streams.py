"""Streams fed in several deliveries, restarted in between, end where the batch jobs end."""

import os
import pathlib
import tempfile

import pytest
from pyarrow import parquet
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from tests.helpers import same_rows, spark_rows
from trackstats import jobs
from trackstats.plans import albums, catalogue, prepare, tracks
from trackstats.schemas import RAW_TRACKS_SCHEMA, TRACK_UPDATES_SCHEMA
from trackstats.streaming import catalogue as streaming_catalogue
from trackstats.streaming import reports
from trackstats.streaming.sources import read_table_stream


def _deliveries(spark, df, folder, prefix, order, parts):
    """Split ``df`` by ``order`` into ``parts`` Parquet files, in delivery order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for part in range(1, parts + 1):
        path = os.path.join(folder, f"{prefix}-{part:03d}.parquet")
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(path + ".dir")
        paths.append(path)
    return paths


def _publish(spark, src_dir, dst_dir, name):
    files = [f for f in os.listdir(src_dir) if f.endswith(".parquet")]
    os.rename(os.path.join(src_dir, files[0]), os.path.join(dst_dir, name))


def test_update_stream_survives_restarts_and_late_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    raw = spark.read.schema(RAW_TRACKS_SCHEMA).parquet(os.path.join(data_dir, "raw_tracks.parquet"))
    updates = spark.read.schema(TRACK_UPDATES_SCHEMA).parquet(os.path.join(data_dir, "track_updates.parquet"))
    work = tempfile.mkdtemp(prefix="stream-test-")
    staging, landing = os.path.join(work, "staging"), os.path.join(work, "landing")
    os.makedirs(landing)
    parts = _deliveries(spark, updates, staging, "updates", "received_at", 4)
    root, checkpoint = os.path.join(work, "catalogue"), os.path.join(work, "checkpoint")
    for group in (parts[:2], parts[2:3], parts[3:]):
        for path in group:
            _publish(spark, path + ".dir", landing, os.path.basename(path))
        stream = read_table_stream(spark, landing, "updates-*.parquet", TRACK_UPDATES_SCHEMA)
        streaming_catalogue.apply_updates_stream(spark, raw, stream, root, checkpoint).awaitTermination()
    # a rerun with nothing new changes nothing
    stream = read_table_stream(spark, landing, "updates-*.parquet", TRACK_UPDATES_SCHEMA)
    streaming_catalogue.apply_updates_stream(spark, raw, stream, root, checkpoint).awaitTermination()
    got = streaming_catalogue.catalogue_view(streaming_catalogue.read_state(spark, root))
    want = catalogue.apply_updates(raw, updates)
    assert same_rows(spark_rows(got), spark_rows(want))


def test_distinct_album_stream_counts_each_pair_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    raw = spark.read.schema(RAW_TRACKS_SCHEMA).parquet(os.path.join(data_dir, "raw_tracks.parquet"))
    work = tempfile.mkdtemp(prefix="stream-test-")
    staging, landing = os.path.join(work, "staging"), os.path.join(work, "landing")
    os.makedirs(landing)
    parts = _deliveries(spark, raw, staging, "raw", "id", 3)
    output, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    for path in parts:
        _publish(spark, path + ".dir", landing, os.path.basename(path))
        stream = read_table_stream(spark, landing, "raw-*.parquet", RAW_TRACKS_SCHEMA)
        reports.run_until_caught_up(reports.albums_per_year_stream(stream, output, checkpoint))
    want = albums.albums_per_year(prepare.album_rows(prepare.clean_tracks(raw)))
    assert same_rows(spark_rows(spark.read.parquet(output)), spark_rows(want))


def test_hourly_update_stream_counts_late_rows_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    updates = spark.read.schema(TRACK_UPDATES_SCHEMA).parquet(os.path.join(data_dir, "track_updates.parquet"))
    work = tempfile.mkdtemp(prefix="stream-test-")
    staging, landing = os.path.join(work, "staging"), os.path.join(work, "landing")
    os.makedirs(landing)
    parts = _deliveries(spark, updates, staging, "updates", "received_at", 3)
    output, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    for path in parts:
        _publish(spark, path + ".dir", landing, os.path.basename(path))
        stream = read_table_stream(spark, landing, "updates-*.parquet", TRACK_UPDATES_SCHEMA)
        reports.run_until_caught_up(reports.updates_per_export_hour_stream(stream, output, checkpoint))
    got = reports.read_hourly_totals(spark, output)
    assert same_rows(spark_rows(got), spark_rows(catalogue.updates_per_export_hour(updates)))


def test_cleaning_stream_appends_each_row_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    raw = spark.read.schema(RAW_TRACKS_SCHEMA).parquet(os.path.join(data_dir, "raw_tracks.parquet"))
    work = tempfile.mkdtemp(prefix="stream-test-")
    staging, landing = os.path.join(work, "staging"), os.path.join(work, "landing")
    os.makedirs(landing)
    parts = _deliveries(spark, raw, staging, "raw", "id", 3)
    output, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    for path in parts + [None]:
        if path is not None:
            _publish(spark, path + ".dir", landing, os.path.basename(path))
        stream = read_table_stream(spark, landing, "raw-*.parquet", RAW_TRACKS_SCHEMA)
        reports.run_until_caught_up(reports.clean_tracks_stream(stream, output, checkpoint))
    got = reports.read_stream_output(spark, output)
    assert same_rows(spark_rows(got), spark_rows(prepare.clean_tracks(raw)))


def test_word_count_stream_merges_changed_words(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    raw = spark.read.schema(RAW_TRACKS_SCHEMA).parquet(os.path.join(data_dir, "raw_tracks.parquet"))
    work = tempfile.mkdtemp(prefix="stream-test-")
    staging, landing = os.path.join(work, "staging"), os.path.join(work, "landing")
    os.makedirs(landing)
    parts = _deliveries(spark, raw, staging, "raw", "id", 3)
    output, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    for path in parts:
        _publish(spark, path + ".dir", landing, os.path.basename(path))
        stream = read_table_stream(spark, landing, "raw-*.parquet", RAW_TRACKS_SCHEMA)
        reports.run_until_caught_up(reports.title_word_counts_stream(stream, output, checkpoint))
    got = reports.read_word_counts(spark, output)
    assert same_rows(spark_rows(got), spark_rows(tracks.title_word_counts(prepare.clean_tracks(raw))))


def test_a_stop_between_any_two_writes_loses_nothing(spark, data_root, tmp_path, monkeypatch):
    data_dir = os.path.join(data_root, "sf0.001")
    raw = spark.read.schema(RAW_TRACKS_SCHEMA).parquet(os.path.join(data_dir, "raw_tracks.parquet"))
    updates = spark.read.schema(TRACK_UPDATES_SCHEMA).parquet(os.path.join(data_dir, "track_updates.parquet"))
    parts = updates.randomSplit([0.5, 0.5], seed=1)
    want = spark_rows(catalogue.apply_updates(raw, updates))
    write = DataFrameWriter.parquet

    class Stopped(Exception):
        pass

    def run(root, writes):
        """Apply both batches, stopping instead of the write after ``writes``."""
        left = [writes]

        def parquet(self, *args, **kwargs):
            if not left[0]:
                raise Stopped
            left[0] -= 1
            return write(self, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
        table = streaming_catalogue.state_table(spark, root)
        table.start(streaming_catalogue.initial_state(raw))
        for number, part in enumerate(parts):
            table.add(part, number)
            table.compact()
        return writes - left[0]

    total = run(str(tmp_path / "whole"), 100)
    assert total >= 3
    for writes in range(total):
        root = str(tmp_path / f"stopped-{writes}")
        with pytest.raises(Stopped):
            run(root, writes)
        run(root, 100)
        got = streaming_catalogue.catalogue_view(streaming_catalogue.read_state(spark, root))
        assert same_rows(spark_rows(got), want)


def test_newest_totals_count_across_merged_generations(spark, tmp_path):
    table = reports.totals_table(spark, str(tmp_path / "totals"), ["word"])
    for number, rows in enumerate([[("a", 1), (None, 1)], [("a", 2), ("b", 1)], [(None, 5)], [("a", 3)], [("a", 3)]]):
        table.add(spark.createDataFrame(rows, "word string, count long"), min(number, 3))
        table.compact()
    assert {tuple(r) for r in table.read().collect()} == {("a", 3), ("b", 1), (None, 5)}


def test_rows_of_the_original_export_are_read_once_to_merge_snapshots(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    streaming_catalogue.initial_state(jobs.read_raw_tracks(spark, data_dir)).write.parquet(str(tmp_path / "state"))
    merged = streaming_catalogue.merge_snapshots(
        spark.read.parquet(str(tmp_path / "state")), jobs.read_track_updates(spark, data_dir)
    )
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("isnull(_exported_at") == 1
    assert streaming_catalogue.catalogue_view(merged).count() == jobs.apply_track_updates(spark, data_dir).count()


def test_scans_for_snapshots_skip_the_files_of_the_original_export(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    raw, updates = jobs.read_raw_tracks(spark, data_dir), jobs.read_track_updates(spark, data_dir)
    stream = read_table_stream(spark, data_dir, "track_updates.parquet", TRACK_UPDATES_SCHEMA)
    root, checkpoint = str(tmp_path / "catalogue"), str(tmp_path / "checkpoint")
    streaming_catalogue.apply_updates_stream(spark, raw, stream, root, checkpoint).awaitTermination()
    table = streaming_catalogue.state_table(spark, root)
    # made-up snapshots of most tracks, enough to be merged into a new base
    more = raw.where("crc32(id) % 4 < 3").selectExpr(
        "*", "'update' AS change_kind", "timestamp '2100-01-01' AS exported_at", "timestamp '2100-01-01' AS received_at"
    )
    table.add(more, 1)
    table.compact()
    assert table.generation() > 0
    bases = [os.path.join(root, f"base-{generation:06d}") for generation in (0, table.generation())]
    for base in bases:
        for path in pathlib.Path(base).glob("*.parquet"):
            file = parquet.ParquetFile(path)
            column = file.schema_arrow.get_field_index("_exported_micros")
            for k in range(file.num_row_groups):
                group = file.metadata.row_group(k)
                assert group.column(column).statistics.null_count in (0, group.num_rows)
    merged = streaming_catalogue.merge_snapshots(spark.read.parquet(bases[1]), updates)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "[IsNull(_exported_micros)]" in plan and "[IsNotNull(_exported_micros)" in plan
    got = streaming_catalogue.catalogue_view(streaming_catalogue.read_state(spark, root))
    assert same_rows(spark_rows(got), spark_rows(catalogue.apply_updates(raw, updates.unionByName(more))))


def test_newest_instants_are_found_once_for_both_joins(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    raw, updates = jobs.read_raw_tracks(spark, data_dir), jobs.read_track_updates(spark, data_dir)
    state = streaming_catalogue.initial_state(raw.unionByName(raw.limit(5).withColumn("id", F.lit(None).cast("string"))))
    merged = streaming_catalogue.catalogue_view(streaming_catalogue.merge_snapshots(state, updates))
    rows = spark_rows(merged)
    assert "ReusedExchange" in merged._jdf.queryExecution().executedPlan().toString()
    # tracks without an id stay as they are
    assert sum(row[0] is None for row in rows) == 5
    assert len(rows) == 5 + catalogue.apply_updates(raw, updates).count()
