"""Hand-written cases for the column expressions and small reports."""

import pytest
from pyspark.sql import functions as F

from trackstats.functions import calendar_parts, decade, genre_family, last_word, normalize_alnum, quote_title
from trackstats.plans import albums, genres, tracks


def test_quote_title(spark):
    df = spark.createDataFrame([('a"b',), (None,), ("",)], "t string")
    assert [r[0] for r in df.select(quote_title(F.col("t"))).collect()] == ['"a b"', None, '""']


def test_normalize_keeps_digits_and_deletes_accents(spark):
    df = spark.createDataFrame([('"Canción #9!"',)], "t string")
    row = df.select(normalize_alnum(F.col("t")).alias("n"), F.length("t").alias("raw")).first()
    assert row.n == "cancin 9" and len(row.n) == 8 and row.raw == 13


@pytest.mark.parametrize(
    "label, word",
    [("dance pop", "pop"), ("k-pop", "k-pop"), ("r&b", "b"), ("jazz/funk", "funk"), ("rock!", "rock"),
     ("---", None), ("", None), ("hip-hop", "hip-hop"), ("a-1", "1"), ("drum & bass", "bass")],
)
def test_last_word(spark, label, word):
    df = spark.createDataFrame([(label,)], "g string")
    assert df.select(last_word(F.col("g"))).first()[0] == word


def test_genre_family(spark):
    labels = ["hip hop", "pop rap", "indie r&b", "Dance Pop", "---"]
    df = spark.createDataFrame([(x,) for x in labels], "g string")
    got = [r[0] for r in df.select(genre_family(F.col("g"))).collect()]
    assert got == ["hop", "rap", "indie r&b", "Dance Pop", "---"]


def test_calendar_parts_utc_and_west(spark):
    df = spark.createDataFrame([(946684800000,), (-62135596800000,), (None,)], "ms bigint")
    utc = df.select(*calendar_parts(F.col("ms")).values()).collect()
    assert tuple(utc[0]) == (2000, 1, 5, 1)
    assert tuple(utc[1]) == (1, 1, 0, 1)
    assert tuple(utc[2]) == (None, None, None, None)
    west = df.select(*calendar_parts(F.col("ms"), "-04:00").values()).collect()
    assert tuple(west[0]) == (1999, 12, 4, 31)
    assert west[1][0] == 0 and west[1][1] == 12


def test_calendar_parts_ignore_session_zone(spark):
    df = spark.createDataFrame([(946684800000,)], "ms bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert tuple(df.select(*calendar_parts(F.col("ms")).values()).first()) == (2000, 1, 5, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_decade(spark):
    df = spark.createDataFrame([(1900,), (1999,), (2000,)], "y int")
    assert [r[0] for r in df.select(decade(F.col("y"))).collect()] == [1900, 1990, 2000]


ALBUM_ROWS = "album_name string, album_type string, album_popularity int, artist_name string, " \
    "year_of_release int, month_of_release int, weekday_of_release int, day_of_release int"


def _album_rows(spark, rows):
    return spark.createDataFrame([(b, "album", 1, a, y, m, 0, 1) for a, b, y, m in rows], ALBUM_ROWS)


def test_distinct_albums_skip_null_parts_but_keep_group(spark):
    rows = [("A", "x", 2000, 1), ("A", "x", 2000, 1), ("B", "x", 2000, 1), ("A", None, 2000, 1), (None, "x", 2001, 1)]
    got = {r[0]: r[1] for r in albums.albums_per_year(_album_rows(spark, rows)).collect()}
    assert got == {2000: 2, 2001: 0}


def test_year_count_is_not_sum_of_months(spark):
    rows = [("A", "x", 2000, 1), ("A", "x", 2000, 2)]
    df = _album_rows(spark, rows)
    assert albums.albums_per_year(df).first()["number_of_albums"] == 1
    assert sorted(r["number_of_albums"] for r in albums.albums_per_month(df).collect()) == [1, 1]


def test_month_matrix_null_year_label(spark):
    rows = [("A", "x", None, None), ("B", "y", 0, 12)]
    df = _album_rows(spark, rows)
    relabelled = [r["year_of_release"] for r in albums.album_month_matrix(df).collect()]
    kept = [r["year_of_release"] for r in albums.album_month_matrix(df, null_year_as=None).collect()]
    assert relabelled == [0, 0] and kept == [None, 0]


def test_peak_months_keep_ties_and_drop_null_year(spark):
    counts = spark.createDataFrame(
        [(2000, 1, 5), (2000, 3, 5), (2000, 12, 2), (None, None, 9)],
        "year_of_release int, month_of_release int, number_of_albums int",
    )
    got = sorted(tuple(r) for r in albums.peak_month_per_year(counts).collect())
    assert got == [(2000, 1, 5), (2000, 3, 5)]


def test_peak_without_december_drops_december_only_year(spark):
    counts = spark.createDataFrame(
        [(2000, 1, 1), (2000, 12, 9), (2001, 12, 4)],
        "year_of_release int, month_of_release int, number_of_albums int",
    )
    got = [tuple(r) for r in albums.peak_month_years_no_december(counts).collect()]
    assert got == [(1, 1, [2000])]


TRACKS = "track_name string, explicit string, popularity int, artist_popularity int, genre_id string, " \
    "year_of_release int"


def test_popular_genres_strict_against_inclusive(spark):
    df = spark.createDataFrame([('"a"', "0", 1, 70, "rock", 2000), ('"b"', "0", 1, 71, "rock", 2000)], TRACKS)
    assert genres.popular_artist_genres(df).first()["count"] == 1
    assert genres.popular_artist_genres(df, inclusive=True).first()["count"] == 2


def test_top_genre_tie_break_and_filters(spark):
    rows = [("t", "0", 1, 1, g, 1990) for g in ["rock", "rock", "jazz", "jazz"] + ["unknown"] * 5]
    rows.append(("t", "0", 1, 1, "pop", 1899))
    df = spark.createDataFrame(rows, TRACKS)
    assert [tuple(r) for r in genres.top_genre_per_year(df).collect()] == [(1990, "jazz", 2)]


def test_popular_tracks_thresholds(spark):
    df = spark.createDataFrame(
        [("t", "0", 50, 1, "g", 2), ("t", "0", 49, 1, "g", 2), ("t", "0", 99, 1, "g", 1), ("t", "0", 99, 1, "g", None)],
        TRACKS,
    )
    assert [tuple(r) for r in tracks.popular_tracks_per_year(df).collect()] == [(2, 1)]


def test_word_counts_keep_empty_word(spark):
    df = spark.createDataFrame([('"The Sun - Live"', "0", 1, 1, "g", 2000), ('"sun"', "0", 1, 1, "g", 2000)], TRACKS)
    got = {r["word"]: r["count"] for r in tracks.title_word_counts(df).collect()}
    assert got == {"sun": 2, "": 1}
