"""Keeping the catalogue current from a stream of re-exported snapshots.

The target table holds the catalogue rows plus two bookkeeping columns: ``_exported_at``, the
export instant of the snapshot a row came from (NULL for rows of the original export), and
``_deleted``, set on a tombstone row that remembers a deleted id. Each micro-batch merges its
snapshots by id: a newer snapshot replaces the id's rows, an equally new one adds its rows (a
snapshot can arrive over several batches), an older one is ignored, and exact repeats collapse.
So late, reordered and redelivered rows end where a batch merge of everything would put them.

A micro-batch only stores its rows; they are merged when the table is read, and into a new base once
they have outgrown half the old one (``streaming.changes``). The merge is idempotent and does not
depend on the order of batches, so a replayed batch ends in the same table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackstats.schemas import RAW_TRACK_COLUMNS
from trackstats.streaming.changes import ChangedTable

_STATE = RAW_TRACK_COLUMNS + ["_exported_at", "_deleted"]


def initial_state(raw: DataFrame) -> DataFrame:
    return raw.select(
        *RAW_TRACK_COLUMNS, F.lit(None).cast("timestamp").alias("_exported_at"), F.lit(False).alias("_deleted")
    )


def with_statistics(state: DataFrame) -> DataFrame:
    """The state as it is stored, with the export instants also as whole numbers.

    Parquet keeps statistics of whole numbers, but by default none of timestamps. They let a scan for
    snapshots skip the files of the original export, and the other way round.
    """
    return state.withColumn("_exported_micros", F.unix_micros("_exported_at"))


def merge_snapshots(state: DataFrame, batch: DataFrame) -> DataFrame:
    """The state after merging a batch of update rows (see the module notes).

    Rows of the original export are older than any snapshot, so they only need to meet the ids that
    have one, and once. All else is as large as the snapshots.
    """
    exported = "_exported_micros" if "_exported_micros" in state.columns else "_exported_at"
    original = state.where(F.col(exported).isNull()).select(*_STATE)
    snapshots = state.where(F.col(exported).isNotNull()).select(*_STATE)
    arrived = batch.where("id IS NOT NULL AND exported_at IS NOT NULL").select(
        *RAW_TRACK_COLUMNS,
        F.col("exported_at").alias("_exported_at"),
        F.coalesce(F.col("change_kind") == "delete", F.lit(False)).alias("_deleted"),
    )
    rows = snapshots.unionByName(arrived)
    newest = rows.groupBy("id").agg(F.max(F.struct("_exported_at", "_deleted")).alias("_newest")).select(
        "id", "_newest._exported_at", F.col("_newest._deleted").alias("_gone")
    )
    deleted = newest.where(F.col("_gone")).select(
        "id",
        *[F.lit(None).cast(state.schema[c].dataType).alias(c) for c in RAW_TRACK_COLUMNS if c != "id"],
        "_exported_at",
        F.lit(True).alias("_deleted"),
    )
    upserted = rows.join(newest.where(~F.col("_gone")).drop("_gone"), ["id", "_exported_at"]).select(*_STATE).distinct()
    # an anti join would take the ids alone, which Spark then finds in a further pass over the snapshots
    touched = newest.select("id", F.col("_exported_at").alias("_newest_export"))
    kept = original.join(touched, "id", "left").where("_newest_export IS NULL").drop("_newest_export")
    return kept.unionByName(deleted).unionByName(upserted)


def catalogue_view(state: DataFrame) -> DataFrame:
    """The catalogue rows of a state table, in the 31 export columns."""
    return state.where(~F.col("_deleted")).select(*RAW_TRACK_COLUMNS)


def state_table(spark: SparkSession, root: str) -> ChangedTable:
    """The catalogue state under ``root``."""

    def merge(base: DataFrame, changes: DataFrame) -> DataFrame:
        return with_statistics(merge_snapshots(base, changes.drop("batch")))

    return ChangedTable(spark, root, merge)


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """The whole state table (catalogue rows, tombstones and bookkeeping columns)."""
    return state_table(spark, root).read().select(*_STATE)


def apply_updates_stream(
    spark: SparkSession, raw: DataFrame, update_stream: DataFrame, root: str, checkpoint: str
) -> StreamingQuery:
    """Start merging streamed snapshots into the catalogue state under ``root``, first filled from ``raw``."""
    table = state_table(spark, root)
    table.start(with_statistics(initial_state(raw)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.add(batch, batch_id)
        table.compact()

    return (
        update_stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
