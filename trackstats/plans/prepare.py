"""Preparation: raw export rows to cleaned tracks, and cleaned tracks to album rows.

Both steps are narrow (one ``where`` and one ``select``): no shuffle, one generated-code stage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.functions import calendar_parts, quote_title
from trackstats.schemas import ALBUM_ROW_COLUMNS, CLEAN_TRACK_COLUMNS, DROPPED_BY_CLEANING


def clean_tracks(raw: DataFrame, zone: str = "UTC", quote_titles: bool = True) -> DataFrame:
    """Clean raw export rows into the 26-column track table every report reads.

    Keeps rows whose ``valence`` is set (repeats stay), quotes the title, drops the eight columns
    no report reads, reads a NULL genre as ``unknown`` and replaces ``release_date`` by its year,
    month, weekday (Monday 0) and day of month in ``zone``. A NULL date gives four NULLs.
    """
    kept = [c for c in raw.columns if c not in DROPPED_BY_CLEANING and c != "release_date"]
    replaced = {
        "track_name": quote_title(F.col("track_name")) if quote_titles else F.col("track_name"),
        "genre_id": F.coalesce(F.col("genre_id"), F.lit("unknown")),
    }
    parts = calendar_parts(F.col("release_date"), zone)
    columns = [replaced.get(c, F.col(c)).alias(c) for c in kept]
    columns += [expr.alias(name) for name, expr in parts.items()]
    return raw.where(F.col("valence").isNotNull()).select(*columns).select(*CLEAN_TRACK_COLUMNS)


def album_rows(tracks: DataFrame) -> DataFrame:
    """The eight album columns of cleaned tracks, one row per track row (no deduplication)."""
    return tracks.select(*ALBUM_ROW_COLUMNS)


# DuckDB statement of cleaned tracks over the ``raw_tracks`` view; the check queries build on it.
CLEAN_TRACKS_SQL = """
SELECT '"' || replace(track_name, '"', ' ') || '"' AS track_name,
       duration, explicit, popularity, acousticness, danceability, energy, instrumentalness, key,
       liveness, loudness, speechiness, tempo, time_signature, valence, album_name, album_type,
       album_popularity, artist_name, artist_popularity, followers,
       coalesce(genre_id, 'unknown') AS genre_id,
       CAST(year(d) AS INTEGER) AS year_of_release,
       CAST(month(d) AS INTEGER) AS month_of_release,
       CAST(isodow(d) - 1 AS INTEGER) AS weekday_of_release,
       CAST(day(d) AS INTEGER) AS day_of_release
FROM (
    SELECT *, DATE '1970-01-01'
              + CAST((release_date - ((release_date % 86400000) + 86400000) % 86400000)
                     // 86400000 AS INTEGER) AS d
    FROM raw_tracks
    WHERE valence IS NOT NULL
)
"""

ALBUM_ROWS_SQL = f"""
SELECT album_name, album_type, album_popularity, artist_name,
       year_of_release, month_of_release, weekday_of_release, day_of_release
FROM ({CLEAN_TRACKS_SQL})
"""


def clean_tracks_sql_over(source: str) -> str:
    """The cleaned-tracks DuckDB statement over another relation with the export columns."""
    return CLEAN_TRACKS_SQL.replace("FROM raw_tracks", f"FROM ({source})")


def with_tracks(body: str) -> str:
    """Prefix a DuckDB statement with a ``tracks`` CTE of cleaned tracks."""
    return f"WITH tracks AS ({CLEAN_TRACKS_SQL})\n{body}"
