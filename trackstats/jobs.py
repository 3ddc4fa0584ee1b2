"""Jobs: each reads the catalogue tables in a folder, runs one report and hands its result on.

A job takes the SparkSession and the folder holding ``raw_tracks.parquet`` (and, where needed,
``track_updates.parquet`` and ``export_lines.parquet``), and returns a DataFrame. Jobs whose result
another job reads write it first, in the format that job expects (JSON Lines for monthly counts,
CSV for track reports, catalog tables for genre stages), then return what was written.
Outputs live under :func:`trackstats.session.job_path`, one folder per input folder.
"""

import datetime
import posixpath
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstats.functions import genre_family
from trackstats.operators import sort_bounded, top_one_per_group
from trackstats.plans import (
    albums,
    approx,
    artists,
    catalogue,
    clusters,
    cube,
    genres,
    history,
    models,
    prepare,
    profiles,
    records,
    similar,
    sql_versions,
    tracks,
)
from trackstats.schemas import (
    ALBUM_ROWS_SCHEMA,
    CLEAN_TRACKS_SCHEMA,
    MONTHLY_COUNTS_SCHEMA,
    EXPORT_LINES_SCHEMA,
    RAW_TRACK_COLUMNS,
    RAW_TRACKS_SCHEMA,
    TRACK_UPDATES_SCHEMA,
)
from trackstats.session import job_path, table_name
from trackstats.sources import export_text, files
from trackstats.streaming import catalogue as streaming_catalogue
from trackstats.streaming import reports as streaming_reports
from trackstats.streaming.sources import read_table_stream


def read_raw_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export table, read with its declared 31-column schema."""
    return spark.read.schema(RAW_TRACKS_SCHEMA).parquet(posixpath.join(data_dir, "raw_tracks.parquet"))


def read_track_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The re-exported snapshots, read with their declared 34-column schema."""
    return spark.read.schema(TRACK_UPDATES_SCHEMA).parquet(posixpath.join(data_dir, "track_updates.parquet"))


def cleaned(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Cleaned tracks as one lazy plan over the raw table (nothing written)."""
    return prepare.clean_tracks(read_raw_tracks(spark, data_dir), zone)


def album_rows_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.album_rows(cleaned(spark, data_dir))


def _json_report(spark: SparkSession, data_dir: str, name: str, df: DataFrame, order: list[str]) -> DataFrame:
    """Write a calendar-sized report as JSON Lines and return it read back, in key order."""
    path = job_path(spark, data_dir, name)
    files.write_json_lines(df, path)
    back = files.read_json_lines(spark, path, df.schema)
    return sort_bounded(back, [F.col(c).asc_nulls_first() for c in order])


def _csv_report(spark: SparkSession, data_dir: str, name: str, df: DataFrame, order: list[str] = ()) -> DataFrame:
    """Write a calendar-sized report as CSV with a header and return it read back."""
    path = job_path(spark, data_dir, name)
    files.write_csv(df, path)
    back = files.read_csv(spark, path, df.schema)
    return sort_bounded(back, list(order)) if order else back


# Preparation -------------------------------------------------------------------------------


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export and write the cleaned rows to a folder, replacing the previous run."""
    path = job_path(spark, data_dir, "clean_tracks")
    cleaned(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.schema(CLEAN_TRACKS_SCHEMA).parquet(path)


def album_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the album columns of cleaned tracks to a folder, replacing the previous run."""
    path = job_path(spark, data_dir, "album_rows")
    album_rows_of(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.schema(ALBUM_ROWS_SCHEMA).parquet(path)


# Albums ------------------------------------------------------------------------------------


def albums_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    df = albums.albums_per_year(album_rows_of(spark, data_dir))
    return _json_report(spark, data_dir, "albums_per_year", df, ["year_of_release"])


def albums_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    df = albums.albums_per_month(album_rows_of(spark, data_dir))
    return _json_report(spark, data_dir, "albums_per_month", df, ["year_of_release", "month_of_release"])


def albums_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    df = albums.albums_per_day(album_rows_of(spark, data_dir))
    return _json_report(spark, data_dir, "albums_per_day", df, ["year_of_release", "day_of_release"])


def albums_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    df = albums.albums_per_weekday(album_rows_of(spark, data_dir))
    return _json_report(spark, data_dir, "albums_per_weekday", df, ["year_of_release", "weekday_of_release"])


def albums_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    df = albums.albums_per_type(album_rows_of(spark, data_dir))
    return _json_report(spark, data_dir, "albums_per_type", df, ["year_of_release", "album_type"])


def album_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    df = albums.album_month_matrix(album_rows_of(spark, data_dir))
    return _json_report(spark, data_dir, "album_month_matrix", df, ["year_of_release"])


def album_month_matrix_null_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month grid as the SQL version computes it: the unknown year stays NULL."""
    return _sql_over_view(spark, data_dir, sql_versions.album_month_matrix_sql, album=True)


REPORT_ZONE = "-04:00"


def albums_per_month_in_zone(spark: SparkSession, data_dir: str, zone: str = REPORT_ZONE) -> DataFrame:
    """Distinct albums per year and month with release dates read at a fixed UTC offset."""
    return albums.albums_per_month(prepare.album_rows(cleaned(spark, data_dir, zone)))


def albums_per_year_by_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return albums.albums_per_year_by_type_matrix(album_rows_of(spark, data_dir))


def album_count_change_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return albums.album_count_change_per_year(album_rows_of(spark, data_dir))


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly album counts as the peak reports read them: the JSON Lines ``albums_per_month`` wrote."""
    albums_per_month(spark, data_dir)
    return files.read_json_lines(spark, job_path(spark, data_dir, "albums_per_month"), MONTHLY_COUNTS_SCHEMA)


def peak_month_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    df = albums.peak_month_per_year(monthly_counts(spark, data_dir))
    return _json_report(spark, data_dir, "peak_month_per_year", df, ["year_of_release", "month_of_release"])


def peak_month_years(spark: SparkSession, data_dir: str) -> DataFrame:
    df = albums.peak_month_years(monthly_counts(spark, data_dir))
    return _json_report(spark, data_dir, "peak_month_years", df, ["month_of_release"])


def peak_month_years_no_december(spark: SparkSession, data_dir: str) -> DataFrame:
    df = albums.peak_month_years_no_december(monthly_counts(spark, data_dir))
    return _json_report(spark, data_dir, "peak_month_years_no_december", df, ["month_of_release"])


def peak_weekday_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return albums.peak_weekday_per_year(album_rows_of(spark, data_dir))


def peak_day_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return albums.peak_day_per_year(album_rows_of(spark, data_dir))


# Genres ------------------------------------------------------------------------------------


def _cleaned_table(spark: SparkSession, data_dir: str, job: str, columns: list[str]) -> DataFrame:
    """The columns of cleaned tracks that a job reads, as a catalog table of its own, written anew."""
    return _stored(spark, data_dir, f"{job}_tracks", cleaned(spark, data_dir).select(*columns))


def _stored(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    return files.store_table(df, table_name(data_dir, name), job_path(spark, data_dir, "tables", name))


def popular_artist_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre-family row counts of popular artists, from a catalog table, stored as a table."""
    known = _cleaned_table(spark, data_dir, "popular_artist_genres", ["artist_popularity", "genre_id"])
    result = genres.popular_artist_genres(known)
    return _stored(spark, data_dir, "popular_artist_genres", result).orderBy(F.col("count").desc(), "final_genre")


def popular_artist_genres_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre-family row counts of popular artists, read from CSV files through an external catalog table."""
    path = job_path(spark, data_dir, "popular_artist_genres_csv")
    columns = cleaned(spark, data_dir).select("artist_popularity", "genre_id")
    files.write_csv(columns, path, lossless=True)
    name = table_name(data_dir, "popular_artist_genres_csv")
    return genres.popular_artist_genres(files.register_csv_table(spark, name, path, columns.schema, lossless=True))


def popular_artist_genres_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL version: popularity 70 included, sorted only within partitions."""
    return _sql_over_view(spark, data_dir, sql_versions.popular_artist_genres_sql, album=False)


def top_genre_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top family per year from 1900, each stage stored as a catalog table.

    Stages: rows per (year, label) of known labels, those labels classified and summed per
    (year, family), and the winner per year.
    """
    tracks_table = _cleaned_table(spark, data_dir, "top_genre_per_year", ["year_of_release", "genre_id"])
    known = tracks_table.where((F.col("year_of_release") >= 1900) & (F.col("genre_id") != "unknown"))
    per_label = _stored(
        spark,
        data_dir,
        "genre_label_counts_1900",
        known.groupBy("year_of_release", "genre_id").agg(F.count(F.lit(1)).alias("rows")),
    )
    per_family = _stored(
        spark,
        data_dir,
        "genre_family_counts_1900",
        per_label.withColumn("final_genre", genre_family(F.col("genre_id")))
        .groupBy("year_of_release", "final_genre")
        .agg(F.sum("rows").alias("count")),
    )
    top = top_one_per_group(per_family, ["year_of_release"], [F.col("count").desc(), F.col("final_genre")])
    return _stored(spark, data_dir, "top_genre_per_year", top.select("year_of_release", "final_genre", "count"))


def genre_profile_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_profile_by_decade(cleaned(spark, data_dir))


def genre_label_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_label_families(read_raw_tracks(spark, data_dir))


def genre_family_counts_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_family_counts_per_year(cleaned(spark, data_dir))


def top_genre_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.top_genre_per_decade(cleaned(spark, data_dir))


def genre_family_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_family_share_by_decade(cleaned(spark, data_dir))


def feature_means_per_genre_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.feature_means_per_genre_family(cleaned(spark, data_dir))


def artists_per_genre_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.artists_per_genre_family(read_raw_tracks(spark, data_dir))


# Tracks ------------------------------------------------------------------------------------


def longest_title_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tracks.longest_title_per_year(cleaned(spark, data_dir))
    return _csv_report(spark, data_dir, "longest_title_per_year", df)


def longest_raw_title_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL version: the cleaned title's length as is, sorted by year."""
    return _sql_over_view(spark, data_dir, sql_versions.longest_title_per_year_sql, album=False)


def popular_tracks_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tracks.popular_tracks_per_year(cleaned(spark, data_dir))
    return _csv_report(spark, data_dir, "popular_tracks_per_year", df)


def feature_means_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tracks.feature_means_per_year(cleaned(spark, data_dir))
    return _csv_report(spark, data_dir, "feature_means_per_year", df, ["year_of_release"])


def feature_means_per_year_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL version: plain double-precision means."""
    return _sql_over_view(spark, data_dir, sql_versions.feature_means_per_year_sql, album=False)


def title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tracks.title_word_counts(cleaned(spark, data_dir))
    path = job_path(spark, data_dir, "title_word_counts")
    # Lossless CSV: the empty word is a real word and must not come back as NULL.
    files.write_csv(df, path, lossless=True)
    return files.read_csv(spark, path, df.schema, lossless=True)


def longest_titles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.longest_titles_per_year(cleaned(spark, data_dir))


def top_title_words_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.top_title_words_per_decade(cleaned(spark, data_dir))


def title_word_counts_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.title_word_counts_per_decade(cleaned(spark, data_dir))


def explicit_share_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.explicit_share_per_year(cleaned(spark, data_dir))


def popularity_histogram_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.popularity_histogram_per_year(cleaned(spark, data_dir))


def duration_stats_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.duration_stats_per_year(cleaned(spark, data_dir))


def feature_means_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.feature_means_per_decade(cleaned(spark, data_dir))


def year_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.year_overview(cleaned(spark, data_dir))



# Updates -----------------------------------------------------------------------------------

AS_OF = datetime.datetime(2024, 4, 1, tzinfo=datetime.timezone.utc)


def _merged(spark: SparkSession, data_dir: str, as_of: datetime.datetime | None) -> DataFrame:
    return catalogue.apply_updates(read_raw_tracks(spark, data_dir), read_track_updates(spark, data_dir), as_of)


def apply_track_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all snapshots and publish the catalogue as a table, replacing it atomically."""
    raw = read_raw_tracks(spark, data_dir)
    updates = read_track_updates(spark, data_dir)
    merged = catalogue.apply_updates(raw, updates)
    base = job_path(spark, data_dir, "catalogue")
    return files.publish_table(spark, merged, table_name(data_dir, "catalogue"), base)


def catalogue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue as it stood at 2024-04-01 00:00 UTC (updates exported by then)."""
    return _merged(spark, data_dir, AS_OF)


def catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of every track with its time span, for reading the catalogue at any instant."""
    path = job_path(spark, data_dir, "catalogue_history")
    versions = history.catalogue_history(read_raw_tracks(spark, data_dir), read_track_updates(spark, data_dir))
    versions.write.mode("overwrite").parquet(path)
    return spark.read.schema(versions.schema).parquet(path)


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the pending updates do to each track, for review before they are merged."""
    return history.catalogue_changes(read_raw_tracks(spark, data_dir), read_track_updates(spark, data_dir))


def albums_per_year_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return albums.albums_per_year(prepare.album_rows(prepare.clean_tracks(_merged(spark, data_dir, None))))


def update_arrival_lag_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.update_arrival_lag_per_day(read_track_updates(spark, data_dir))


# Profiles and artists ----------------------------------------------------------------------


def duplicate_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.duplicate_rows(read_raw_tracks(spark, data_dir))


def raw_tracks_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.null_profile(read_raw_tracks(spark, data_dir))


def album_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return artists.album_track_counts(read_raw_tracks(spark, data_dir))


def artist_catalogue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return artists.artist_catalogue_summary(read_raw_tracks(spark, data_dir))


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    return artists.artist_collaborations(read_raw_tracks(spark, data_dir))


def artist_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return artists.artist_collaboration_components(read_raw_tracks(spark, data_dir))


def artist_collaboration_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return artists.artist_collaboration_rank(read_raw_tracks(spark, data_dir))


def artist_collaboration_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    return artists.artist_collaboration_cores(read_raw_tracks(spark, data_dir))


def misspelt_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return artists.misspelt_artist_names(read_raw_tracks(spark, data_dir))


def reissued_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return artists.reissued_songs(read_raw_tracks(spark, data_dir))


def related_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return artists.related_genres(read_raw_tracks(spark, data_dir))


def track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one nested record per track for serving and search."""
    path = job_path(spark, data_dir, "track_records")
    nested = records.track_records(read_raw_tracks(spark, data_dir))
    nested.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def release_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cells of the full export and total those of all stored exports."""
    folder = job_path(spark, data_dir, "release_cells")
    cube.store_cells(cube.release_cells(read_raw_tracks(spark, data_dir)), folder, "full")
    return cube.release_cube(spark.read.parquet(folder))


# Export files ------------------------------------------------------------------------------


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(posixpath.join(data_dir, "export_lines.parquet"))


def _export_records(spark: SparkSession, data_dir: str, job: str | None = None) -> DataFrame:
    """Parsed export records; for a named ``job`` they are written once to that job's records
    folder (replacing its previous run) and read back, so its outputs share one parse."""
    records = export_text.parse_records(read_export_lines(spark, data_dir), RAW_TRACKS_SCHEMA)
    if job is None:
        return records
    path = job_path(spark, data_dir, "export_records", job)
    records.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _quarantine(spark: SparkSession, data_dir: str, records: DataFrame) -> None:
    """Write the records that cannot be read, with file, line and reason, next to the job output."""
    export_text.record_errors(records).write.mode("overwrite").parquet(job_path(spark, data_dir, "export_quarantine"))


def parse_track_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 31-column rows of the good export records; bad records go to the quarantine folder."""
    records = _export_records(spark, data_dir, "parse_track_export")
    _quarantine(spark, data_dir, records)
    return export_text.typed_rows(records, RAW_TRACKS_SCHEMA)


def export_record_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_text.record_errors(_export_records(spark, data_dir))


def clean_track_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files end to end: parse, quarantine bad records, clean, write the cleaned rows."""
    records = _export_records(spark, data_dir, "clean_track_export")
    _quarantine(spark, data_dir, records)
    rows = export_text.typed_rows(records, RAW_TRACKS_SCHEMA).select(*RAW_TRACK_COLUMNS)
    path = job_path(spark, data_dir, "clean_track_export")
    prepare.clean_tracks(rows).write.mode("overwrite").parquet(path)
    return spark.read.schema(CLEAN_TRACKS_SCHEMA).parquet(path)


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records with column names from the header line and types inferred from the values."""
    lines = read_export_lines(spark, data_dir)
    first = lines.where(F.col("line_no") == 1).select("text").first()
    header = first["text"].rstrip("\r") if first else export_text.header_line(RAW_TRACKS_SCHEMA)
    names = header.split(",")
    records = export_text.parse_records(lines, RAW_TRACKS_SCHEMA)
    return export_text.infer_types(records.where(F.col("fields").isNotNull()), names)


# CSV hand-over ------------------------------------------------------------------------------


def clean_tracks_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tracks written as lossless CSV and read back with the declared cleaned schema."""
    path = job_path(spark, data_dir, "cleaned_tracks_csv")
    files.write_csv(cleaned(spark, data_dir), path, lossless=True)
    return files.read_csv(spark, path, CLEAN_TRACKS_SCHEMA, lossless=True)


def clean_raw_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export from its CSV files, the form in which exports are delivered."""
    export = job_path(spark, data_dir, "raw_export_csv")
    files.write_csv(read_raw_tracks(spark, data_dir), export, lossless=True)
    path = job_path(spark, data_dir, "clean_raw_csv_export")
    prepare.clean_tracks(files.read_raw_export_csv(spark, export)).write.mode("overwrite").parquet(path)
    return spark.read.schema(CLEAN_TRACKS_SCHEMA).parquet(path)


def infer_cleaned_schema_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tracks written as default CSV and read back with types inferred from the values."""
    path = job_path(spark, data_dir, "cleaned_tracks_default_csv")
    files.write_csv(cleaned(spark, data_dir), path)
    return files.read_csv(spark, path)


# Approximate reports -----------------------------------------------------------------------


def approx_albums_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_albums_per_year(album_rows_of(spark, data_dir))


def approx_albums_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_albums_per_month(album_rows_of(spark, data_dir))


def approx_tracks_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_tracks_per_artist(read_raw_tracks(spark, data_dir))


def approx_artists_per_genre_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_artists_per_genre_family(read_raw_tracks(spark, data_dir))


def approx_popularity_quantiles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_popularity_quantiles_per_year(cleaned(spark, data_dir))


def approx_duration_quantiles_per_genre_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_duration_quantiles_per_genre_family(cleaned(spark, data_dir))


def sampled_feature_means_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sampled_feature_means_per_year(cleaned(spark, data_dir))


def approx_top_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_title_words(cleaned(spark, data_dir))


# Streams -----------------------------------------------------------------------------------


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "raw_tracks.parquet", RAW_TRACKS_SCHEMA)


def _update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "track_updates.parquet", TRACK_UPDATES_SCHEMA)


def _stream_paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    return job_path(spark, data_dir, "streams", name, "output"), job_path(spark, data_dir, "streams", name, "checkpoint")


def clean_tracks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export as it arrives; resumes from its checkpoint, so reruns add nothing twice."""
    output, checkpoint = _stream_paths(spark, data_dir, "clean_tracks")
    streaming_reports.run_until_caught_up(
        streaming_reports.clean_tracks_stream(_raw_stream(spark, data_dir), output, checkpoint)
    )
    return streaming_reports.read_stream_output(spark, output)


def _aggregate_stream(spark: SparkSession, data_dir: str, name: str, start) -> DataFrame:
    output, checkpoint = _stream_paths(spark, data_dir, name)
    streaming_reports.run_until_caught_up(start(_raw_stream(spark, data_dir), output, checkpoint))
    return spark.read.parquet(output)


def albums_per_year_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aggregate_stream(spark, data_dir, "albums_per_year", streaming_reports.albums_per_year_stream)


def title_word_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    output, checkpoint = _stream_paths(spark, data_dir, "title_word_changes")
    streaming_reports.run_until_caught_up(
        streaming_reports.title_word_counts_stream(_raw_stream(spark, data_dir), output, checkpoint)
    )
    return streaming_reports.read_word_counts(spark, output)


def popular_tracks_per_year_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aggregate_stream(
        spark, data_dir, "popular_tracks_per_year", streaming_reports.popular_tracks_per_year_stream
    )


def updates_per_export_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, tracks and deletes per export hour, kept exact while updates stream in."""
    output, checkpoint = _stream_paths(spark, data_dir, "hour_track_changes")
    streaming_reports.run_until_caught_up(
        streaming_reports.updates_per_export_hour_stream(_update_stream(spark, data_dir), output, checkpoint)
    )
    return streaming_reports.read_hourly_totals(spark, output)


def apply_track_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshots into the catalogue state and return its current rows."""
    root, checkpoint = _stream_paths(spark, data_dir, "catalogue_changes")
    streaming_reports.run_until_caught_up(
        streaming_catalogue.apply_updates_stream(
            spark, read_raw_tracks(spark, data_dir), _update_stream(spark, data_dir), root, checkpoint
        )
    )
    return streaming_catalogue.catalogue_view(streaming_catalogue.read_state(spark, root))


# Everything at once ------------------------------------------------------------------------

ALBUM_REPORTS = {
    "albums_per_year": albums.albums_per_year,
    "albums_per_month": albums.albums_per_month,
    "albums_per_day": albums.albums_per_day,
    "albums_per_weekday": albums.albums_per_weekday,
    "albums_per_type": albums.albums_per_type,
    "album_month_matrix": albums.album_month_matrix,
    "album_month_matrix_null_year": partial(albums.album_month_matrix, null_year_as=None),
    "albums_per_year_by_type_matrix": albums.albums_per_year_by_type_matrix,
    "album_count_change_per_year": albums.album_count_change_per_year,
    "peak_weekday_per_year": albums.peak_weekday_per_year,
    "peak_day_per_year": albums.peak_day_per_year,
}

TRACK_REPORTS = {
    "longest_title_per_year": tracks.longest_title_per_year,
    "longest_raw_title_per_year": partial(tracks.longest_title_per_year, normalize=False),
    "popular_tracks_per_year": tracks.popular_tracks_per_year,
    "feature_means_per_year": tracks.feature_means_per_year,
    "feature_means_per_year_double": partial(tracks.feature_means_per_year, single_precision=False),
    "feature_means_per_decade": tracks.feature_means_per_decade,
    "explicit_share_per_year": tracks.explicit_share_per_year,
    "popularity_histogram_per_year": tracks.popularity_histogram_per_year,
    "duration_stats_per_year": tracks.duration_stats_per_year,
    "year_overview": tracks.year_overview,
    "longest_titles_per_year": tracks.longest_titles_per_year,
    "title_word_counts": tracks.title_word_counts,
    "title_word_counts_per_decade": tracks.title_word_counts_per_decade,
    "top_title_words_per_decade": tracks.top_title_words_per_decade,
}
# Titles and words may be empty, which only lossless CSV keeps apart from NULL.
TEXT_REPORTS = {n for n in TRACK_REPORTS if "titles" in n or "title_word" in n}

GENRE_REPORTS = {
    "popular_artist_genres": genres.popular_artist_genres,
    "popular_artist_genres_inclusive": partial(genres.popular_artist_genres, inclusive=True),
    "top_genre_per_year": genres.top_genre_per_year,
    "genre_profile_by_decade": genres.genre_profile_by_decade,
    "genre_family_counts_per_year": genres.genre_family_counts_per_year,
    "top_genre_per_decade": genres.top_genre_per_decade,
    "genre_family_share_by_decade": genres.genre_family_share_by_decade,
    "feature_means_per_genre_family": genres.feature_means_per_genre_family,
}
# Reports that need rows or columns that cleaning drops, or dates read in another zone.
RAW_REPORTS = {
    "album_track_counts": artists.album_track_counts,
    "albums_per_month_in_zone": lambda raw: albums.albums_per_month(
        prepare.album_rows(prepare.clean_tracks(raw, REPORT_ZONE))
    ),
    "reissued_songs": artists.reissued_songs,
    "related_genres": artists.related_genres,
    "genre_label_families": genres.genre_label_families,
    "artists_per_genre_family": genres.artists_per_genre_family,
}


def refresh_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export once, then write every album, peak, genre and track report from it.

    The cleaned rows are written once and every report reads that folder, so the raw export is
    scanned a single time. Album reports count distinct albums, so they read the distinct album rows,
    written once as well. They go out as JSON Lines (the peak reports read the monthly
    counts back with their declared schema), track reports as CSV (word counts lossless, since
    the empty word is a word), genre reports as catalog tables. Returns one row per report with
    its format, folder and row count as read back.
    """
    base = job_path(spark, data_dir, "refresh")
    cleaned_path = posixpath.join(base, "clean_tracks")
    cleaned(spark, data_dir).write.mode("overwrite").parquet(cleaned_path)
    tracks_df = spark.read.schema(CLEAN_TRACKS_SCHEMA).parquet(cleaned_path)
    albums_path = posixpath.join(base, "album_rows")
    prepare.album_rows(tracks_df).distinct().write.mode("overwrite").parquet(albums_path)
    rows = spark.read.schema(ALBUM_ROWS_SCHEMA).parquet(albums_path)
    written: list[tuple[str, str, str, DataFrame]] = []

    for name, report in ALBUM_REPORTS.items():
        path = posixpath.join(base, name)
        df = report(rows)
        files.write_json_lines(df, path)
        written.append((name, "json", path, files.read_json_lines(spark, path, df.schema)))
    monthly = files.read_json_lines(spark, posixpath.join(base, "albums_per_month"), MONTHLY_COUNTS_SCHEMA)
    for name, report in {
        "peak_month_per_year": albums.peak_month_per_year,
        "peak_month_years": albums.peak_month_years,
        "peak_month_years_no_december": albums.peak_month_years_no_december,
    }.items():
        path = posixpath.join(base, name)
        df = report(monthly)
        files.write_json_lines(df, path)
        written.append((name, "json", path, files.read_json_lines(spark, path, df.schema)))
    stored_words = None
    for name, report in TRACK_REPORTS.items():
        path = posixpath.join(base, name)
        # the most frequent words are chosen from the counts written just before
        df = tracks.top_words_of_counts(stored_words) if name == "top_title_words_per_decade" else report(tracks_df)
        lossless = name in TEXT_REPORTS
        files.write_csv(df, path, lossless=lossless)
        stored = files.read_csv(spark, path, df.schema, lossless=lossless)
        if name == "title_word_counts_per_decade":
            stored_words = stored
        written.append((name, "csv", path, stored))
    raw = read_raw_tracks(spark, data_dir)
    genre_results = {name: report(tracks_df) for name, report in GENRE_REPORTS.items()}
    genre_results |= {name: report(raw) for name, report in RAW_REPORTS.items()}
    for name, result in genre_results.items():
        path = posixpath.join(base, "tables", name)
        stored = files.store_table(result, table_name(data_dir, f"refresh_{name}"), path)
        written.append((name, "table", path, stored))

    summaries = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(kind).alias("format"), F.lit(path).alias("path"), "rows"
        )
        for name, kind, path, df in written
    ]
    result = summaries[0]
    for summary in summaries[1:]:
        result = result.unionByName(summary)
    return result


# Spark SQL versions over a view --------------------------------------------------------------


def _sql_over_view(spark: SparkSession, data_dir: str, query, album: bool) -> DataFrame:
    """Run a SQL version over a temporary view of album rows or cleaned tracks.

    The view gets a name of its own for this call and is dropped once the query is analysed
    (the DataFrame keeps its resolved plan), so concurrent calls never see each other's views.
    """
    source = album_rows_of(spark, data_dir) if album else cleaned(spark, data_dir)
    view = f"{'album_rows' if album else 'tracks'}_{uuid.uuid4().hex}"
    source.createOrReplaceTempView(view)
    try:
        return query(spark, view)
    finally:
        spark.catalog.dropTempView(view)


def albums_per_year_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sql_over_view(spark, data_dir, sql_versions.albums_per_year_sql, album=True)


def albums_per_month_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sql_over_view(spark, data_dir, sql_versions.albums_per_month_sql, album=True)


def albums_per_day_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sql_over_view(spark, data_dir, sql_versions.albums_per_day_sql, album=True)


def albums_per_weekday_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sql_over_view(spark, data_dir, sql_versions.albums_per_weekday_sql, album=True)


def albums_per_type_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sql_over_view(spark, data_dir, sql_versions.albums_per_type_sql, album=True)


def top_genre_per_year_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sql_over_view(spark, data_dir, sql_versions.top_genre_per_year_sql, album=False)


def genre_profile_by_decade_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sql_over_view(spark, data_dir, sql_versions.genre_profile_by_decade_sql, album=False)


def popular_tracks_per_year_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sql_over_view(spark, data_dir, sql_versions.popular_tracks_per_year_sql, album=False)


def title_word_counts_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sql_over_view(spark, data_dir, sql_versions.title_word_counts_sql, album=False)


# Models ------------------------------------------------------------------------------------


def track_feature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.track_feature_clusters(read_raw_tracks(spark, data_dir))


def track_feature_clusters_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.track_feature_clusters_fixed(read_raw_tracks(spark, data_dir))


def popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.popularity_model(read_raw_tracks(spark, data_dir))


def hit_track_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.hit_track_classifier(read_raw_tracks(spark, data_dir))


def genre_family_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.genre_family_classifier(read_raw_tracks(spark, data_dir))


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other tracks of every track with a full audio profile."""
    return similar.similar_tracks(read_raw_tracks(spark, data_dir))


def similar_tracks_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five very similar tracks for every track with a full audio profile, at least 95 % of them the nearest."""
    return similar.similar_tracks_approximate(read_raw_tracks(spark, data_dir))
