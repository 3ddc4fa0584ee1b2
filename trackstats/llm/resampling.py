"""Select training texts by importance resampling.

Two generative models of hashed words and word pairs are counted, one over target texts and one
over all texts. A text's weight is the ratio of its probabilities under them. Adding Gumbel noise
to the logarithms of the weights and keeping the k largest draws k texts without replacement in
proportion to their weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.llm.joins import sized
from trackstats.llm.words import Words, shingles, spaced_words, text_chunks
from trackstats.sources.scratch import RunTables

BUCKETS = 10_000


def _buckets(column: pa.Array, words: Words) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bucket of each n-gram, row of each n-gram) for runs of rows."""
    for first, end, data, offsets in text_chunks(column):
        hashes, bounds, _, _ = words(data, offsets)
        rows = np.repeat(np.arange(end - first), np.diff(bounds))
        pairs = shingles(hashes, 2) if len(hashes) > 1 else hashes[:0]
        inside = rows[1:] == rows[:-1]
        grams = np.concatenate([hashes, pairs[inside]])
        yield first, end, (grams % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([rows, rows[1:][inside]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum n-grams per bucket over a task's texts."""
    words, target, raw = Words(spaced_words()), np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        wanted = batch.column("is_target").to_numpy(zero_copy_only=False).astype(bool)
        for first, end, buckets, rows in _buckets(batch.column("text"), words):
            raw += np.bincount(buckets, minlength=BUCKETS)
            target += np.bincount(buckets[wanted[first:end][rows]], minlength=BUCKETS)
    yield pa.record_batch({"bucket": np.arange(BUCKETS), "target": target, "raw": raw})


def _weigh(ratios, full_ngrams: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(spaced_words())
        for batch in batches:
            for first, end, buckets, rows in _buckets(batch.column("text"), words):
                total = np.bincount(rows, ratios.value[buckets], end - first)
                if full_ngrams is not None:
                    total *= np.minimum(1, full_ngrams / np.maximum(np.bincount(rows, minlength=end - first), 1))
                yield pa.record_batch(
                    [batch.column("doc_id")[first:end], pa.array(total)], ["doc_id", "log_weight"]
                )

    return run


def log_weights(docs: DataFrame, targets: DataFrame, full_ngrams: int | None = None) -> DataFrame:
    """(doc_id, log_weight) of every row of ``docs``; ``targets`` (doc_id) names the target texts.

    The weight is the ratio of the text's whole probabilities. With ``full_ngrams``, a text of more
    n-grams weighs like one of that many, so that length decides less. NULL and empty texts weigh 0. Without targets all weigh about 0.
    """
    spark = docs.sparkSession
    marks = sized(targets.select("doc_id").dropna().distinct().withColumn("is_target", F.lit(True)))
    marked = docs.select("doc_id", "text").join(marks, "doc_id", "left")
    counts = (
        marked.select("text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
        .mapInArrow(_count, "bucket long, target long, raw long")
        .groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw"))
        .orderBy("bucket").toPandas()
    )
    ratios = np.zeros(BUCKETS)
    if counts["target"].sum() if len(counts) else 0:
        target, raw = (counts[c].to_numpy(float) + 1 for c in ("target", "raw"))
        ratios = np.log(target / target.sum()) - np.log(raw / raw.sum())
    shared = spark.sparkContext.broadcast(ratios)
    return docs.select("doc_id", "text").mapInArrow(_weigh(shared, full_ngrams), "doc_id long, log_weight double")


def _kth_largest(keys: DataFrame, k: int, bins: int = 4096) -> float:
    """The k-th largest value of column ``key``, by counting ever finer bins."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while low < high:
        step = (high - low) / bins
        place = F.least(F.floor((F.col("key") - low) / step), F.lit(bins - 1)).cast("int")
        inside = keys.where(F.col("key").between(low, high))
        counts = inside.groupBy(place.alias("bin")).agg(
            F.count(F.lit(1)).alias("rows"), F.min("key").alias("least"), F.max("key").alias("most")
        )
        for row in sorted(counts.collect(), reverse=True):
            if k <= row["rows"]:
                low, high = row["least"], row["most"]
                break
            k -= row["rows"]
    return low


def resample(
    docs: DataFrame, targets: DataFrame, share: float, seed: int = 7, full_ngrams: int | None = None
) -> DataFrame:
    """(doc_id, log_weight, selected): draw ``share`` of the rows in proportion to their weights.

    The noise of a text depends on its doc_id and ``seed`` only, so a rerun selects the same texts.
    Repeated rows share their noise and are selected together; rows tied at the limit all are.
    """
    noise = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keys, _ = RunTables(docs.sparkSession, "resampling").write(
        log_weights(docs, targets, full_ngrams).withColumn("key", F.col("log_weight") - F.log(-F.log(noise))), "keys"
    )
    wanted = round(keys.count() * share)
    if not wanted:
        return keys.select("doc_id", "log_weight", F.lit(False).alias("selected"))
    return keys.select("doc_id", "log_weight", (F.col("key") >= _kth_largest(keys, wanted)).alias("selected"))
