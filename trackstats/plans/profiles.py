"""Profiles of the raw export: repeated rows and NULLs per column.

Both are single scans: the NULL profile is one global aggregate (one partial row per task), then
an unpivot to one row per column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.schemas import RAW_TRACK_COLUMNS


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every distinct row that occurs more than once, with ``copies``; NULL equals NULL."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: its name, how many rows hold NULL there, and all rows."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
    )
    long = counts.unpivot("_rows", list(df.columns), "column_name", "null_count")
    return long.select("column_name", "null_count", F.col("_rows").alias("rows"))


_COLUMNS = ", ".join(RAW_TRACK_COLUMNS)

# DuckDB statements over the ``raw_tracks`` view.
DUPLICATE_EXPORT_ROWS_SQL = f"""
SELECT {_COLUMNS}, count(*) AS copies FROM raw_tracks GROUP BY ALL HAVING count(*) >= 2
"""

RAW_TRACKS_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS rows FROM raw_tracks"
    for c in RAW_TRACK_COLUMNS
)
