"""One nested record per track, from the flattened export.

Rows are first reduced per track and artist, then per track, so genre repeats never multiply and a
track with thousands of credits is spread over many tasks until its list is put together.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.schemas import RAW_TRACK_COLUMNS

ARTIST_COLUMNS = ["artist_name", "artist_popularity", "followers", "genre_id"]
TRACK_COLUMNS = [c for c in RAW_TRACK_COLUMNS if c not in ["id", *ARTIST_COLUMNS]]


def track_records(raw: DataFrame) -> DataFrame:
    """Per track id: its columns and ``artists``, a list of artists with their genres, both by name.

    Where an id's rows disagree, the smallest value counts. A track without a named artist has an
    empty list, an artist without a genre an empty list of genres.
    """
    smallest = [F.min(c).alias(c) for c in TRACK_COLUMNS]
    credits = raw.groupBy("id", "artist_name").agg(
        *smallest,
        F.min("artist_popularity").alias("artist_popularity"),
        F.min("followers").alias("followers"),
        F.array_sort(F.collect_set("genre_id")).alias("genres"),
    )
    artist = F.when(
        F.col("artist_name").isNotNull(), F.struct("artist_name", "artist_popularity", "followers", "genres")
    )
    return credits.groupBy("id").agg(*smallest, F.array_sort(F.collect_list(artist)).alias("artists"))


# DuckDB statement over the ``raw_tracks`` view.
TRACK_RECORDS_SQL = f"""
WITH credits AS (
    SELECT id, artist_name, min(artist_popularity) AS artist_popularity, min(followers) AS followers,
           coalesce(list_sort(list(DISTINCT genre_id) FILTER (WHERE genre_id IS NOT NULL)), []) AS genres
    FROM raw_tracks WHERE artist_name IS NOT NULL GROUP BY ALL
),
lists AS (
    SELECT id, list(row(artist_name, artist_popularity, followers, genres) ORDER BY artist_name) AS artists
    FROM credits GROUP BY id
),
tracks AS (SELECT id, {", ".join(f"min({c}) AS {c}" for c in TRACK_COLUMNS)} FROM raw_tracks GROUP BY id)
SELECT t.*, coalesce(l.artists, []) AS artists FROM tracks t LEFT JOIN lists l ON t.id = l.id
"""
