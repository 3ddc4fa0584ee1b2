"""Declared schemas of the catalogue tables.

Every field is nullable and order matters: a CSV schema binds columns by position.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 31 columns of the catalogue export, in export order.
RAW_TRACKS_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("track_name", StringType()),
        StructField("disc_number", IntegerType()),
        StructField("duration", LongType()),
        StructField("explicit", StringType()),
        StructField("audio_feature_id", StringType()),
        StructField("preview_url", StringType()),
        StructField("track_number", IntegerType()),
        StructField("popularity", IntegerType()),
        StructField("is_playable", StringType()),
        StructField("acousticness", DoubleType()),
        StructField("danceability", DoubleType()),
        StructField("energy", DoubleType()),
        StructField("instrumentalness", DoubleType()),
        StructField("key", IntegerType()),
        StructField("liveness", DoubleType()),
        StructField("loudness", DoubleType()),
        StructField("mode", IntegerType()),
        StructField("speechiness", DoubleType()),
        StructField("tempo", DoubleType()),
        StructField("time_signature", IntegerType()),
        StructField("valence", DoubleType()),
        StructField("album_name", StringType()),
        StructField("album_group", StringType()),
        StructField("album_type", StringType()),
        StructField("release_date", LongType()),
        StructField("album_popularity", IntegerType()),
        StructField("artist_name", StringType()),
        StructField("artist_popularity", IntegerType()),
        StructField("followers", IntegerType()),
        StructField("genre_id", StringType()),
    ]
)

RAW_TRACK_COLUMNS = [f.name for f in RAW_TRACKS_SCHEMA.fields]

# Columns that cleaning removes.
DROPPED_BY_CLEANING = [
    "id",
    "disc_number",
    "audio_feature_id",
    "preview_url",
    "track_number",
    "is_playable",
    "mode",
    "album_group",
]

CALENDAR_COLUMNS = ["year_of_release", "month_of_release", "weekday_of_release", "day_of_release"]

# The 26 columns of cleaned tracks: the kept export columns, then the four date parts.
CLEAN_TRACKS_SCHEMA = StructType(
    [f for f in RAW_TRACKS_SCHEMA.fields if f.name not in DROPPED_BY_CLEANING and f.name != "release_date"]
    + [StructField(name, IntegerType()) for name in CALENDAR_COLUMNS]
)

CLEAN_TRACK_COLUMNS = [f.name for f in CLEAN_TRACKS_SCHEMA.fields]

# The eight album columns the album reports read; one row per cleaned track row.
ALBUM_ROWS_SCHEMA = StructType(
    [
        StructField("album_name", StringType()),
        StructField("album_type", StringType()),
        StructField("album_popularity", IntegerType()),
        StructField("artist_name", StringType()),
    ]
    + [StructField(name, IntegerType()) for name in CALENDAR_COLUMNS]
)

ALBUM_ROW_COLUMNS = [f.name for f in ALBUM_ROWS_SCHEMA.fields]

# Monthly album counts as the peak-month reports read them back; the count narrows to INT.
MONTHLY_COUNTS_SCHEMA = StructType(
    [
        StructField("year_of_release", IntegerType()),
        StructField("month_of_release", IntegerType()),
        StructField("number_of_albums", IntegerType()),
    ]
)

# Re-exported snapshots: the export columns, then the change columns.
UPDATE_COLUMNS = ["change_kind", "exported_at", "received_at"]

TRACK_UPDATES_SCHEMA = StructType(
    list(RAW_TRACKS_SCHEMA.fields)
    + [
        StructField("change_kind", StringType()),
        StructField("exported_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)

EXPORT_LINES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("text", StringType()),
    ]
)

AUDIO_FEATURES = [
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "speechiness",
    "valence",
]
