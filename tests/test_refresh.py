"""Refreshing every report from one cleaned table gives the reports computed directly."""

import os

from tests.helpers import same_rows, spark_rows
from trackstats import jobs
from trackstats.plans import albums, prepare, tracks
from trackstats.schemas import MONTHLY_COUNTS_SCHEMA
from trackstats.sources import files


def test_refresh_writes_every_report(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    summary = {r.report: r for r in jobs.refresh_all_reports(spark, data_dir).collect()}
    assert set(summary) >= set(jobs.ALBUM_REPORTS) | set(jobs.TRACK_REPORTS) | set(jobs.GENRE_REPORTS) | set(jobs.RAW_REPORTS)
    in_zone = jobs.albums_per_month_in_zone(spark, data_dir)
    assert same_rows(spark_rows(spark.read.parquet(summary["albums_per_month_in_zone"].path)), spark_rows(in_zone))
    assert summary["album_track_counts"].rows == jobs.album_track_counts(spark, data_dir).count()
    assert summary["popular_artist_genres_inclusive"].rows == jobs.popular_artist_genres_inclusive(spark, data_dir).count()
    cleaned = prepare.clean_tracks(jobs.read_raw_tracks(spark, data_dir))
    direct = albums.albums_per_year(prepare.album_rows(cleaned))
    written = files.read_json_lines(spark, summary["albums_per_year"].path, direct.schema)
    assert same_rows(spark_rows(written), spark_rows(direct))
    monthly = files.read_json_lines(spark, summary["albums_per_month"].path, MONTHLY_COUNTS_SCHEMA)
    assert summary["peak_month_years"].rows == albums.peak_month_years(monthly).count()
    words = files.read_csv(spark, summary["title_word_counts"].path, tracks.title_word_counts(cleaned).schema,
                           lossless=True)
    assert same_rows(spark_rows(words), spark_rows(tracks.title_word_counts(cleaned)))
    top = files.read_csv(spark, summary["top_title_words_per_decade"].path, tracks.top_title_words_per_decade(cleaned).schema,
                         lossless=True)
    assert same_rows(spark_rows(top), spark_rows(tracks.top_title_words_per_decade(cleaned)))
    # album reports read each distinct album row once
    stored = spark.read.parquet(os.path.join(os.path.dirname(summary["albums_per_year"].path), "album_rows"))
    assert stored.count() == prepare.album_rows(cleaned).distinct().count() < cleaned.count()
