"""Score texts by the difference of their cross-entropy under two language models.

A target model and a background model, both of words given the word before, are counted over the
whole corpus and share one vocabulary and one smoothing. A word that the target model finds less
surprising than the background model lowers a text's difference, so texts like the target score
low.

A text is scored by what all other texts say: its own words and pairs are taken out of both models
first. A target text thus scores like an equal text that was never named as one.

The models hold every word and every pair of words, however rare, and no task ever holds a whole
model. Texts are taken in groups. A group counts its own words and pairs once each and sends the counts
out by hash. The sums over all groups come back to every group that asked, in the order of its hashes, so
that they need not be named again. Within a group, texts are counted and scored a few at a time, so that
only the different words and pairs of the group are held at once.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.llm.joins import sized
from trackstats.llm.words import Words, mix, spaced_words, text_chunks
from trackstats.sources.scratch import RunTables

GROUP_BYTES = 8 << 20
PART_BYTES = 1 << 19
SMOOTHING = 20.0
IS_WORD = np.uint64(1)


def _gather(most_bytes: int):
    """Rows with about ``most_bytes`` of text at a time, each group as one compressed value."""

    def packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            for part in parts:
                stream.write_batch(part)
        return pa.record_batch({"texts": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for first, end, data, _ in text_chunks(batch.column("text"), max(1, most_bytes // 4)):
                parts.append(batch.slice(first, end - first))
                size += len(data)
                if size >= most_bytes:
                    yield packed(parts)
                    parts, size = [], 0
        if parts:
            yield packed(parts)

    return run


def _items(texts: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    """For a few texts at a time: hash and row of every word and then of every pair of words; which words end a pair.

    Words are odd and pairs even. The first word of a text ends none.
    """
    words, done = Words(spaced_words()), 0
    for batch in texts.to_batches():
        for first, end, data, offsets in text_chunks(batch.column("text"), PART_BYTES):
            hashes, bounds, _, _ = words(data, offsets)
            word, rows = hashes | IS_WORD, np.repeat(np.arange(done + first, done + end), np.diff(bounds))
            paired = np.zeros(len(word), bool)
            paired[1:] = rows[1:] == rows[:-1]
            ends = np.flatnonzero(paired)
            pairs = mix(word[ends - 1] * np.uint64(0x9E3779B97F4A7C15) + word[ends]) & ~IS_WORD
            yield np.concatenate([word, pairs]), np.append(rows, rows[ends]), paired
        done += len(batch)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes of all parts, in order, and the sums of their two rows of counts.

    A part names each of its hashes once, in order.
    """
    found, _ = np.unique(np.concatenate([items for items, _ in parts]), return_counts=True)
    sums = np.zeros((2, len(found)), np.int64)
    for items, counts in parts:
        sums[:, np.searchsorted(found, items)] += counts
    return found, sums


def _counted(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The different words and pairs, in order, and how often each occurs in all texts and in target texts."""
    wanted, parts = texts["is_target"].to_numpy(), []
    for items, rows, _ in _items(texts):
        found, every = np.unique(items, return_counts=True)
        named, target = np.unique(items[wanted[rows]], return_counts=True)
        counts = np.zeros((2, len(found)), np.int32)
        counts[0], counts[1, np.searchsorted(found, named)] = every, target
        parts.append((found, counts))
    return _summed(parts)


def _packed(*columns: np.ndarray) -> bytes:
    """Whole numbers, compressed with like bytes side by side."""
    return pa.compress(np.concatenate(columns).view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, columns: int, size: int) -> np.ndarray:
    """``columns`` rows of ``size`` whole numbers."""
    planes = np.frombuffer(pa.decompress(data, 8 * columns * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).reshape(columns, size)


def _send(buckets: int):
    """The counts of each group, one row for every bucket of hashes; higher buckets hold higher hashes."""

    def counts(group: int, texts: pa.Table) -> pa.RecordBatch:
        found, sums = _counted(texts)
        bucket = (found >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        bounds = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
        slices = [slice(*x) for x in pairwise(bounds)]
        columns = {
            "bucket": np.arange(buckets),
            "group": np.full(buckets, group),
            "size": np.diff(bounds),
            # steps between sorted hashes are smaller numbers
            "items": [_packed(np.diff(found[x], prepend=np.uint64(0))) for x in slices],
            "counts": [_packed(*sums[:, x]) for x in slices],
        }
        return pa.record_batch([pa.array(x) for x in columns.values()], list(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, texts in ((g, t) for batch in batches for g, t in zip(*batch.select(["group", "texts"]).columns)):
            yield counts(group.as_py(), pa.ipc.open_stream(texts.as_buffer()).read_all())

    return run


def _answer(sent: pa.Table) -> pa.Table:
    """For each group that sent counts to a bucket: the sums over all groups of its items there, in order.

    Every answer also tells how many different words the bucket holds and how often they occur.
    """
    sizes = sent["size"].to_pylist()
    steps = (_unpacked(x.as_py(), 1, n)[0].view(np.uint64) for x, n in zip(sent["items"], sizes))
    items = [np.cumsum(x, dtype=np.uint64) for x in steps]
    found, sums = _summed([(x, _unpacked(y.as_py(), 2, n)) for x, y, n in zip(items, sent["counts"], sizes)])
    is_word = (found & IS_WORD).astype(bool)
    columns = {
        "group": sent["group"],
        "bucket": sent["bucket"],
        "size": sent["size"],
        "sums": [_packed(*sums[:, np.searchsorted(found, x)]) for x in items],
        "vocabulary": np.full(len(sent), is_word.sum()),
        "n_all": np.full(len(sent), sums[0][is_word].sum()),
        "n_target": np.full(len(sent), sums[1][is_word].sum()),
    }
    return pa.table(columns)


def _score(group: pa.Table, answers: pa.Table) -> pa.Table:
    """Cross-entropies of the texts of a group."""
    texts = pa.ipc.open_stream(group["texts"][0].as_buffer()).read_all()
    found, _ = _counted(texts)
    answers = answers.sort_by("bucket")
    sums = np.concatenate(
        [_unpacked(x.as_py(), 2, n) for x, n in zip(answers["sums"], answers["size"].to_pylist())], axis=1
    )
    vocabulary, *totals = (pc.sum(answers[c]).as_py() for c in ("vocabulary", "n_all", "n_target"))
    wanted = texts["is_target"].to_numpy()
    n_words, entropies = np.zeros(len(texts), np.int64), np.zeros((2, len(texts)))
    for items, rows, paired in _items(texts):
        different, place = np.unique(items, return_inverse=True)
        place, size = np.searchsorted(found, different)[place], len(paired)
        # hashes that also tell the rows apart
        _, own_place, own = np.unique(
            mix(items + mix(rows.astype(np.uint64) + np.uint64(1))), return_inverse=True, return_counts=True
        )
        own = own[own_place]
        n_words += np.bincount(rows[:size], minlength=len(texts))
        for entropy, counts, mine, total in zip(entropies, sums, (own, own * wanted[rows]), totals):
            elsewhere = counts[place] - mine
            word, pair, before = elsewhere[:size], np.zeros(size), np.zeros(size)
            pair[paired], before[paired] = elsewhere[size:], word[np.flatnonzero(paired) - 1]
            chance = (word + 1) / max(total + vocabulary, 1)
            surprise = -np.log((pair + SMOOTHING * chance) / (before + SMOOTHING))
            entropy += np.bincount(rows[:size], surprise, len(texts))
    entropies /= np.maximum(n_words, 1)
    background, target = entropies
    columns = {"doc_id": texts["doc_id"], "n_words": n_words, "target": target, "background": background}
    return pa.table(columns | {"difference": target - background})


def cross_entropy_difference(
    docs: DataFrame,
    targets: DataFrame,
    frequent_words: int | None = None,
    frequent_pairs: int | None = None,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, target and background cross-entropy and their difference.

    ``targets`` (doc_id) names the target texts; the background is every text. Both models count
    every word and every pair of words of all texts but the one being scored; only the totals keep its
    words. Texts without words
    score 0. Repeated rows are texts of their own, count for each other and score alike. Other
    columns are not read. A task holds about ``group_bytes`` of text at a time, or one longer text.
    ``frequent_words`` and ``frequent_pairs`` are still accepted but change nothing, since no counts
    are sent to every task.
    """
    scratch = RunTables(docs.sparkSession, "crossentropy")
    marks = sized(targets.select("doc_id").dropna().distinct().withColumn("is_target", F.lit(True)))
    marked = docs.select("doc_id", "text").join(marks, "doc_id", "left").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("is_target", F.lit(False)).alias("is_target"), "text"
    )
    gathered = marked.mapInArrow(_gather(group_bytes), "texts binary")
    groups, groups_path = scratch.write(gathered.withColumn("group", F.monotonically_increasing_id()), "groups")
    # as many buckets as groups, so that neither outgrows a task
    buckets = max(1, groups.count())
    sent = groups.mapInArrow(_send(buckets), "bucket long, group long, size long, items binary, counts binary")
    answers = sent.groupBy("bucket").applyInArrow(
        _answer, "group long, bucket long, size long, sums binary, vocabulary long, n_all long, n_target long"
    )
    scores, _ = scratch.write(
        groups.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
            _score, "doc_id long, n_words long, target double, background double, difference double"
        ),
        "scores",
    )
    scratch.remove(groups_path)
    return scores
