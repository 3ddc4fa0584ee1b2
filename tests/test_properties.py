"""Properties that hold whatever the data: partitioning, repeats, grains, order and session."""

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import same_rows, spark_rows
from trackstats import jobs
from trackstats.plans import albums, catalogue, prepare, tracks


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return jobs.read_raw_tracks(spark, os.path.join(data_root, "odd"))


def _rows(df):
    return prepare.album_rows(prepare.clean_tracks(df))


def test_results_do_not_depend_on_partitioning(raw):
    one = spark_rows(albums.albums_per_month(_rows(raw.coalesce(1))))
    many = spark_rows(albums.albums_per_month(_rows(raw.repartition(13))))
    assert one == many


def test_repeated_rows_leave_album_reports_unchanged(raw):
    doubled = raw.unionByName(raw)
    for report in (albums.albums_per_year, albums.albums_per_month, albums.album_month_matrix,
                   albums.peak_weekday_per_year):
        assert spark_rows(report(_rows(raw))) == spark_rows(report(_rows(doubled)))


def test_months_add_up_to_at_least_the_year(raw):
    yearly = {r[0]: r[1] for r in albums.albums_per_year(_rows(raw)).collect()}
    monthly = {}
    for r in albums.albums_per_month(_rows(raw)).collect():
        monthly[r[0]] = monthly.get(r[0], 0) + r[2]
    assert all(monthly[y] >= n for y, n in yearly.items())


def test_peak_years_count_the_winners(raw):
    counts = albums.albums_per_month(_rows(raw)).withColumn("number_of_albums", F.col("number_of_albums").cast("int"))
    winners = albums.peak_month_per_year(counts).count()
    assert sum(r.num_years for r in albums.peak_month_years(counts).collect()) == winners


def test_sorted_reports_come_back_in_order(spark, data_root):
    rows = jobs.albums_per_month(spark, os.path.join(data_root, "odd")).collect()
    keys = [(r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0) for r in rows]
    assert keys == sorted(keys)
    means = tracks.feature_means_per_year(prepare.clean_tracks(jobs.read_raw_tracks(spark, os.path.join(data_root, "odd"))))
    years = [r[0] for r in means.collect()]
    assert years == sorted(years)


@pytest.mark.parametrize("setting, value", [("spark.sql.ansi.enabled", "false"),
                                            ("spark.sql.session.timeZone", "America/Los_Angeles")])
def test_results_do_not_depend_on_the_session(spark, data_root, setting, value):
    data_dir = os.path.join(data_root, "odd")
    raw = jobs.read_raw_tracks(spark, data_dir)
    updates = jobs.read_track_updates(spark, data_dir)

    def run():
        cleaned = prepare.clean_tracks(raw)
        return [
            spark_rows(cleaned),
            spark_rows(albums.albums_per_month(prepare.album_rows(cleaned))),
            spark_rows(tracks.feature_means_per_year(cleaned)),
            spark_rows(catalogue.apply_updates(raw, updates, jobs.AS_OF)),
            spark_rows(catalogue.update_arrival_lag_per_day(updates)),
        ]

    before = run()
    previous = spark.conf.get(setting)
    try:
        spark.conf.set(setting, value)
        after = run()
    finally:
        spark.conf.set(setting, previous)
    for a, b in zip(before, after):
        assert same_rows(a, b)
