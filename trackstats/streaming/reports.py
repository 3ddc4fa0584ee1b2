"""Incremental reports: the export streams in and the results stay exact.

Progress and aggregation state live in a checkpoint folder, so a stopped job resumes where it
left off: each micro-batch is recorded before its output is committed, and a replayed batch
rewrites the same output. Stateless cleaning appends to a Parquet folder through the exactly-once
file sink. Aggregates whose result is bounded by the calendar run in complete mode and each batch
replaces the result folder; word counts and hourly totals run in update mode and each batch adds
only the rows it changed, the newest of which counts (``streaming.changes``). Either way a replay
cannot double count. Distinct album counts keep every (year, artist, album) key in state,
which is what an exact distinct count over an unbounded stream needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackstats.plans import prepare, tracks
from trackstats.schemas import CLEAN_TRACKS_SCHEMA
from trackstats.streaming.changes import ChangedTable


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything there is, then stop."""
    query.awaitTermination()


def clean_tracks_stream(raw_stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Append cleaned rows of the streamed export to a Parquet folder."""
    cleaned = prepare.clean_tracks(raw_stream)
    return (
        cleaned.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def read_stream_output(spark: SparkSession, output: str) -> DataFrame:
    """The cleaned rows a stream committed (its file-sink log decides which files count)."""
    return spark.read.schema(CLEAN_TRACKS_SCHEMA).parquet(output)


def _replace_each_batch(result: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return (
        result.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def totals_table(spark: SparkSession, output: str, keys: list[str]) -> ChangedTable:
    """Totals per ``keys`` under ``output``, of which the newest batch's value counts."""

    def newest(base: DataFrame | None, changes: DataFrame) -> DataFrame:
        rows = changes if base is None else changes.unionByName(base.withColumn("batch", F.lit(-1)))
        values = F.struct(*[c for c in rows.columns if c not in (*keys, "batch")])
        return rows.groupBy(*keys).agg(F.max_by(values, "batch").alias("_values")).select(*keys, "_values.*")

    return ChangedTable(spark, output, newest)


def _merge_changed(result: DataFrame, output: str, checkpoint: str, keys: list[str]) -> StreamingQuery:
    """Run an aggregate in update mode, adding each batch's changed rows to the totals in ``output``."""
    table = totals_table(result.sparkSession, output, keys)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.add(batch, batch_id)
        table.compact()

    return (
        result.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def albums_per_year_stream(raw_stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Distinct (artist, album) pairs per release year, kept exact as batches arrive."""
    rows = prepare.album_rows(prepare.clean_tracks(raw_stream))
    keys = ["year_of_release", "artist_name", "album_name"]
    counted = F.count_if(F.col("artist_name").isNotNull() & F.col("album_name").isNotNull())
    result = rows.dropDuplicates(keys).groupBy("year_of_release").agg(counted.alias("number_of_albums"))
    return _replace_each_batch(result, output, checkpoint)


WORD_KEYS = ["word"]
HOUR_KEYS = ["w", "id"]


def title_word_counts_stream(raw_stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Occurrences of every non-stop title word, kept current as batches arrive."""
    return _merge_changed(tracks.title_word_counts(prepare.clean_tracks(raw_stream)), output, checkpoint, WORD_KEYS)


def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """The word counts that ``title_word_counts_stream`` keeps."""
    return totals_table(spark, output, WORD_KEYS).read()


def popular_tracks_per_year_stream(raw_stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Rows with popularity 50 or more per year after year 1, kept current as batches arrive."""
    return _replace_each_batch(tracks.popular_tracks_per_year(prepare.clean_tracks(raw_stream)), output, checkpoint)


def updates_per_export_hour_stream(update_stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Per (export hour, track): rows and deletes, late arrivals included (no watermark).

    A micro-batch emits only the (hour, track) totals it changed, and these replace their old values.
    A replayed batch carries the same totals.
    """
    per_track = update_stream.groupBy(F.window("exported_at", "1 hour").alias("w"), "id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("change_kind") == "delete").alias("deletes"),
    )
    return _merge_changed(per_track, output, checkpoint, HOUR_KEYS)


def read_hourly_totals(spark: SparkSession, output: str) -> DataFrame:
    """Rows, distinct tracks and deletes per export hour from the stream's (hour, track) totals."""
    return totals_table(spark, output, HOUR_KEYS).read().groupBy("w").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("tracks"), F.sum("deletes").alias("deletes")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows", "tracks", "deletes")
