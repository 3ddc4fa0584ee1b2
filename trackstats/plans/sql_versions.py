"""Spark SQL versions of the reports, over a view of cleaned tracks or album rows.

Catalyst plans these exactly like the DataFrame versions. Four of them differ in values on
purpose: the month grid keeps the unknown year NULL, the genre counts include popularity 70, the
title lengths are not normalised and the feature means stay in double precision.
"""

from pyspark.sql import DataFrame, SparkSession

from trackstats.functions.genres import WORD_PATTERN
from trackstats.vocab import GENRE_FAMILIES, STOP_WORDS


def _family_case(label: str) -> str:
    families = ", ".join(f"'{f}'" for f in GENRE_FAMILIES)
    last = f"try_element_at(regexp_extract_all({label}, '{WORD_PATTERN.replace(chr(92), chr(92) * 2)}', 0), -1)"
    return f"CASE WHEN {last} IN ({families}) THEN {last} ELSE {label} END"


def _albums_by(spark: SparkSession, view: str, keys: str) -> DataFrame:
    return spark.sql(
        f"""
        SELECT {keys}, COUNT(DISTINCT artist_name, album_name) AS number_of_albums
        FROM {view}
        GROUP BY {keys}
        ORDER BY {keys}
        """
    )


def albums_per_year_sql(spark: SparkSession, view: str) -> DataFrame:
    return _albums_by(spark, view, "year_of_release")


def albums_per_month_sql(spark: SparkSession, view: str) -> DataFrame:
    return _albums_by(spark, view, "year_of_release, month_of_release")


def albums_per_day_sql(spark: SparkSession, view: str) -> DataFrame:
    return _albums_by(spark, view, "year_of_release, day_of_release")


def albums_per_weekday_sql(spark: SparkSession, view: str) -> DataFrame:
    return _albums_by(spark, view, "year_of_release, weekday_of_release")


def albums_per_type_sql(spark: SparkSession, view: str) -> DataFrame:
    return _albums_by(spark, view, "year_of_release, album_type")


def album_month_matrix_sql(spark: SparkSession, view: str) -> DataFrame:
    """Year-by-month grid with 0 in empty cells; the unknown year stays NULL."""
    months = ", ".join(str(m) for m in range(1, 13))
    cells = ", ".join(f"COALESCE(`{m}`, 0) AS `{m}`" for m in range(1, 13))
    return spark.sql(
        f"""
        WITH monthly AS (
            SELECT year_of_release, month_of_release,
                   COUNT(DISTINCT artist_name, album_name) AS number_of_albums
            FROM {view}
            GROUP BY year_of_release, month_of_release
        )
        SELECT year_of_release, {cells}
        FROM monthly
        PIVOT (SUM(number_of_albums) FOR month_of_release IN ({months}))
        ORDER BY year_of_release
        """
    )


def popular_artist_genres_sql(spark: SparkSession, view: str) -> DataFrame:
    """Row counts per family for artist popularity 70 or more, sorted only within partitions."""
    return spark.sql(
        f"""
        WITH per_label AS (
            SELECT genre_id, COUNT(*) AS n FROM {view} WHERE artist_popularity >= 70 GROUP BY genre_id
        )
        SELECT {_family_case('genre_id')} AS final_genre, SUM(n) AS count
        FROM per_label
        GROUP BY 1
        SORT BY count DESC
        """
    )


def top_genre_per_year_sql(spark: SparkSession, view: str) -> DataFrame:
    """The family with most rows per year from 1900 (count named ``genre_count``)."""
    return spark.sql(
        f"""
        WITH per_label AS (
            SELECT year_of_release, genre_id, COUNT(*) AS n
            FROM {view}
            WHERE year_of_release >= 1900 AND genre_id <> 'unknown'
            GROUP BY year_of_release, genre_id
        ), families AS (
            SELECT year_of_release, {_family_case('genre_id')} AS final_genre, SUM(n) AS genre_count
            FROM per_label
            GROUP BY 1, 2
        ), ranked AS (
            SELECT *, ROW_NUMBER() OVER (PARTITION BY year_of_release
                                         ORDER BY genre_count DESC, final_genre) AS rn
            FROM families
        )
        SELECT year_of_release, final_genre, genre_count FROM ranked WHERE rn = 1
        """
    )


def genre_profile_by_decade_sql(spark: SparkSession, view: str) -> DataFrame:
    """Means of five columns for labels ending in 'pop', per decade from 1900."""
    last = f"try_element_at(regexp_extract_all(genre_id, '{WORD_PATTERN.replace(chr(92), chr(92) * 2)}', 0), -1)"
    return spark.sql(
        f"""
        SELECT year_of_release - year_of_release % 10 AS decade,
               AVG(TRY_CAST(explicit AS DOUBLE)) AS avg_explicit, AVG(acousticness) AS avg_acousticness,
               AVG(energy) AS avg_energy, AVG(loudness) AS avg_loudness, AVG(valence) AS avg_valence
        FROM {view}
        WHERE year_of_release >= 1900 AND {last} = 'pop'
        GROUP BY 1
        ORDER BY decade
        """
    )


def longest_title_per_year_sql(spark: SparkSession, view: str) -> DataFrame:
    """Greatest length of the cleaned title as is (quotes and punctuation count), per year."""
    return spark.sql(
        f"""
        SELECT year_of_release, MAX(LENGTH(track_name)) AS max_length
        FROM {view}
        WHERE year_of_release IS NOT NULL
        GROUP BY year_of_release
        ORDER BY year_of_release
        """
    )


def popular_tracks_per_year_sql(spark: SparkSession, view: str) -> DataFrame:
    return spark.sql(
        f"""
        SELECT year_of_release, COUNT(*) AS song_count
        FROM {view}
        WHERE popularity >= 50 AND year_of_release > 1
        GROUP BY year_of_release
        ORDER BY year_of_release
        """
    )


def feature_means_per_year_sql(spark: SparkSession, view: str) -> DataFrame:
    """Feature means of rows above popularity 70 per year, in double precision."""
    names = ["acousticness", "danceability", "energy", "instrumentalness", "liveness", "loudness",
             "speechiness", "tempo", "valence"]
    means = ", ".join(f"AVG({n}) AS avg_{n}" for n in names)
    return spark.sql(
        f"""
        SELECT year_of_release, AVG(TRY_CAST(explicit AS DOUBLE)) AS avg_explicit, {means}
        FROM {view}
        WHERE popularity > 70 AND year_of_release IS NOT NULL
        GROUP BY year_of_release
        ORDER BY year_of_release
        """
    )


def title_word_counts_sql(spark: SparkSession, view: str) -> DataFrame:
    stops = ", ".join(f"'{w}'" for w in STOP_WORDS)
    return spark.sql(
        f"""
        SELECT word, COUNT(*) AS count
        FROM (
            SELECT EXPLODE(SPLIT(LOWER(REGEXP_REPLACE(track_name, '[^A-Za-z ]', '')), ' ', -1)) AS word
            FROM {view}
        )
        WHERE word NOT IN ({stops})
        GROUP BY word
        ORDER BY count DESC
        """
    )
