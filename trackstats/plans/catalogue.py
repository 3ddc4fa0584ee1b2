"""Merging re-exported snapshots into the catalogue, and statistics of the update feed.

For each track id the newest snapshot (all rows at the greatest ``exported_at``) wins, whatever
order rows arrived in; a snapshot holding a delete removes the id. The newest instant per id comes
from two aggregates that combine map-side, and the snapshot's rows are matched to it with an
equi-join on (id, exported_at), so even an id with a huge history never lands whole in one task.
The catalogue then drops touched ids with an anti join, which adaptive execution turns into a
broadcast when the touched ids prove small at run time and a sort-merge join otherwise.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstats.plans.albums import ALBUMS_PER_YEAR_SQL
from trackstats.schemas import RAW_TRACK_COLUMNS

MICROS_PER_DAY = 86_400_000_000


def instant(moment: datetime.datetime) -> Column:
    """A TIMESTAMP literal of an aware ``datetime`` (naive ones are read as UTC)."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=datetime.timezone.utc)
    epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    return F.timestamp_micros(F.lit((moment - epoch) // datetime.timedelta(microseconds=1)))


def considered_updates(updates: DataFrame, as_of: datetime.datetime | None = None) -> DataFrame:
    """Updates exported at or before ``as_of`` (all of them when it is None)."""
    if as_of is None:
        return updates
    return updates.where(F.col("exported_at") <= instant(as_of))


def newest_snapshot_per_id(updates: DataFrame) -> DataFrame:
    """(id, exported_at, deleted): each id's newest export instant and whether that snapshot
    holds a delete. Two aggregates that combine map-side, so a hot id costs no single task."""
    per_snapshot = updates.groupBy("id", "exported_at").agg(
        F.max(F.col("change_kind") == "delete").alias("deleted")
    )
    newest = per_snapshot.groupBy("id").agg(F.max(F.struct("exported_at", "deleted")).alias("_newest"))
    return newest.select("id", "_newest.exported_at", F.coalesce("_newest.deleted", F.lit(False)).alias("deleted"))


def latest_snapshots(updates: DataFrame) -> DataFrame:
    """Rows of each id's newest snapshot, with ``deleted`` telling whether it holds a delete.

    The rows are matched to their id's newest instant with an equi-join on (id, exported_at), so
    an id's older snapshots hash elsewhere and only one snapshot's rows meet in a task.
    """
    return updates.join(newest_snapshot_per_id(updates), ["id", "exported_at"])


def apply_updates(raw: DataFrame, updates: DataFrame, as_of: datetime.datetime | None = None) -> DataFrame:
    """The catalogue after merging the updates: 31 export columns.

    Ids absent from the considered updates keep their rows, repeats included; an upserted id's
    rows become its newest snapshot with exact repeats collapsed; a deleted id disappears.
    """
    considered = considered_updates(updates, as_of)
    newest = newest_snapshot_per_id(considered)
    upserts = (
        considered.join(newest.where(~F.col("deleted")), ["id", "exported_at"])
        .select(*RAW_TRACK_COLUMNS)
        .distinct()
    )
    untouched = raw.select(*RAW_TRACK_COLUMNS).join(newest.select("id"), "id", "left_anti")
    return untouched.unionByName(upserts)


def utc_day(ts: Column) -> Column:
    """UTC calendar DATE of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def lag_seconds(updates: DataFrame) -> Column:
    """Whole seconds from export to arrival, microseconds dropped toward zero."""
    micros = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("exported_at"))
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(F.ceil(micros / 1_000_000)).cast("bigint")


def update_arrival_lag_per_day(updates: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Rows, late rows and the greatest lag per UTC day of export."""
    lag = lag_seconds(updates)
    return updates.groupBy(utc_day(F.col("exported_at")).alias("export_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > late_after_seconds).alias("late_rows"),
        F.max(lag).alias("max_lag_seconds"),
    )


def updates_per_export_hour(updates: DataFrame) -> DataFrame:
    """Rows, distinct tracks and deletes per UTC clock hour of export time (batch form)."""
    hour = F.window("exported_at", "1 hour")
    return (
        updates.groupBy(hour.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("id").alias("tracks"),
            F.count_if(F.col("change_kind") == "delete").alias("deletes"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows", "tracks", "deletes")
    )


_COLUMNS = ", ".join(RAW_TRACK_COLUMNS)


def _apply_sql(where: str) -> str:
    return f"""
WITH considered AS (SELECT * FROM track_updates {where}),
latest AS (SELECT id, max(exported_at) AS m FROM considered GROUP BY id),
snap AS (SELECT c.* FROM considered c JOIN latest l ON c.id = l.id AND c.exported_at = l.m),
deleted AS (SELECT DISTINCT id FROM snap WHERE change_kind = 'delete')
SELECT {_COLUMNS} FROM raw_tracks WHERE id NOT IN (SELECT id FROM considered)
UNION ALL
SELECT DISTINCT {_COLUMNS} FROM snap WHERE id NOT IN (SELECT id FROM deleted)
"""


# DuckDB statements over the ``raw_tracks`` and ``track_updates`` views.
APPLY_TRACK_UPDATES_SQL = _apply_sql("")
CATALOGUE_AS_OF_SQL = _apply_sql("WHERE exported_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'")

UPDATE_ARRIVAL_LAG_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', exported_at) AS DATE) AS export_day, count(*) AS rows,
       count(*) FILTER (WHERE lag > 3600) AS late_rows, max(lag) AS max_lag_seconds
FROM (SELECT *, CAST(trunc((epoch_us(received_at) - epoch_us(exported_at)) / 1000000) AS BIGINT) AS lag
      FROM track_updates)
GROUP BY 1
"""

UPDATES_PER_EXPORT_HOUR_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', exported_at))) AS window_start,
       timezone('UTC', date_trunc('hour', timezone('UTC', exported_at)) + INTERVAL 1 HOUR) AS window_end,
       count(*) AS rows, count(DISTINCT id) AS tracks, count(*) FILTER (WHERE change_kind = 'delete') AS deletes
FROM track_updates
GROUP BY 1, 2
"""

ALBUMS_PER_YEAR_AFTER_UPDATES_SQL = (
    f"WITH merged AS ({APPLY_TRACK_UPDATES_SQL})\n" + ALBUMS_PER_YEAR_SQL.replace("FROM raw_tracks", "FROM merged")
)
