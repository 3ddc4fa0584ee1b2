"""Versions of the catalogue: every state of every track over time, and what updates change.

A version of a track is the set of rows that one snapshot gave it, valid from the snapshot's instant
to the next one of the same track. Rows of the first export are valid from no known instant.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackstats.plans.catalogue import apply_updates, instant, utc_day
from trackstats.schemas import RAW_TRACK_COLUMNS, RAW_TRACKS_SCHEMA


def snapshot_spans(updates: DataFrame) -> DataFrame:
    """(id, exported_at, deleted, valid_to): each distinct snapshot and the next instant of its id.

    The next instant is looked for among those of the same UTC day first, then among the first ones
    of later days, so a track exported very often is not ordered within a single task.
    """
    day = utc_day(F.col("exported_at"))
    snapshots = updates.groupBy("id", day.alias("_day"), "exported_at").agg(
        F.max(F.col("change_kind") == "delete").alias("deleted")
    )
    in_day = Window.partitionBy("id", "_day").orderBy("exported_at")
    days = snapshots.groupBy("id", "_day").agg(F.min("exported_at").alias("_first"))
    next_day = days.select("id", "_day", F.lead("_first").over(Window.partitionBy("id").orderBy("_day")).alias("_later"))
    return (
        snapshots.withColumn("_next", F.lead("exported_at").over(in_day))
        .join(next_day, ["id", "_day"])
        .select("id", "exported_at", "deleted", F.coalesce("_next", "_later").alias("valid_to"))
    )


def catalogue_history(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Every row of every version of every track, with ``valid_from`` and ``valid_to``.

    The first version keeps its repeated rows, later ones hold each distinct row once. A snapshot with
    a delete has no rows but ends the version before it. Arrival order and redelivery do not matter.
    """
    first_change = updates.groupBy("id").agg(F.min("exported_at").alias("valid_to"))
    first = (
        raw.select(*RAW_TRACK_COLUMNS)
        .join(first_change, "id", "left")
        .select(*RAW_TRACK_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to")
    )
    rows = updates.where("change_kind <> 'delete'").select(*RAW_TRACK_COLUMNS, "exported_at").distinct()
    spans = snapshot_spans(updates).where(~F.col("deleted")).drop("deleted")
    later = rows.join(spans, ["id", "exported_at"]).select(
        *RAW_TRACK_COLUMNS, F.col("exported_at").alias("valid_from"), "valid_to"
    )
    return first.unionByName(later)


def catalogue_at(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The catalogue as it stood at ``moment``, read from its history."""
    at = instant(moment)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    open_then = F.col("valid_to").isNull() | (F.col("valid_to") > at)
    return history.where(begun & open_then).select(*RAW_TRACK_COLUMNS)


def _as_text(column: str) -> Column:
    """A column's value as text that differs whenever the values do; NULL stays NULL."""
    value = F.col(column)
    if RAW_TRACKS_SCHEMA[column].dataType.typeName() == "double":
        value = value + F.lit(0.0)  # makes -0.0 and 0.0 the same text
    return value.cast("string")


def catalogue_changes(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """(id, change, rows_before, rows_after, changed_columns) of every track that the updates change.

    Only tracks in the updates can differ, so no others are compared. Their rows before and after are
    reduced to distinct ones, NULLs being equal. Columns are compared as sets of distinct (id, column,
    value) entries, so a track with very many rows spreads over many tasks.
    """
    touched = raw.join(updates.select("id").distinct(), "id", "left_semi")
    before = touched.select(*RAW_TRACK_COLUMNS, F.lit(1).alias("_before"), F.lit(0).alias("_after"))
    after = apply_updates(touched, updates).select("*", F.lit(0).alias("_before"), F.lit(1).alias("_after"))
    sides = [F.max("_before").alias("_before"), F.max("_after").alias("_after")]
    rows = before.unionByName(after).groupBy(*RAW_TRACK_COLUMNS).agg(*sides)
    tracks = (
        rows.groupBy("id")
        .agg(
            F.sum("_before").cast("bigint").alias("rows_before"),
            F.sum("_after").cast("bigint").alias("rows_after"),
            F.count_if(F.col("_before") != F.col("_after")).alias("_unequal"),
        )
        .where("_unequal > 0")
    )
    compared = [c for c in RAW_TRACK_COLUMNS if c != "id"]
    entries = F.array(*[F.struct(F.lit(i).alias("_column"), _as_text(c).alias("_value")) for i, c in enumerate(compared)])
    columns = (
        rows.select("id", F.inline(entries), "_before", "_after")
        .groupBy("id", "_column", "_value")
        .agg(*sides)
        .where("_before <> _after")
        .groupBy("id")
        .agg(F.array_sort(F.collect_set("_column")).alias("_columns"))
    )
    names = F.array(*map(F.lit, compared))
    change = (
        F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    )
    listed = F.transform(F.coalesce("_columns", F.array().cast("array<int>")), lambda i: F.get(names, i))
    return tracks.join(columns, "id", "left").select(
        "id",
        change.alias("change"),
        "rows_before",
        "rows_after",
        F.when(change == "changed", listed).alias("changed_columns"),
    )


_COLUMNS = ", ".join(RAW_TRACK_COLUMNS)

# DuckDB statement over the ``raw_tracks`` and ``track_updates`` views.
CATALOGUE_HISTORY_SQL = f"""
WITH spans AS (
    SELECT id, exported_at, bool_or(change_kind = 'delete') AS deleted,
           lead(exported_at) OVER (PARTITION BY id ORDER BY exported_at) AS valid_to
    FROM track_updates GROUP BY id, exported_at
),
firsts AS (SELECT id, min(exported_at) AS valid_to FROM track_updates GROUP BY id)
SELECT {", ".join(f"r.{c}" for c in RAW_TRACK_COLUMNS)}, CAST(NULL AS TIMESTAMPTZ) AS valid_from, f.valid_to
FROM raw_tracks r LEFT JOIN firsts f ON r.id = f.id
UNION ALL
SELECT {", ".join(f"u.{c}" for c in RAW_TRACK_COLUMNS)}, u.exported_at, s.valid_to
FROM (SELECT DISTINCT {_COLUMNS}, exported_at FROM track_updates) u
JOIN spans s ON u.id = s.id AND u.exported_at = s.exported_at AND NOT s.deleted
"""
