"""Remove passages that an earlier text, or the same text earlier on, already has.

Every string of ``LENGTH`` bytes that occurred before is removed, exactly and across the whole
corpus. Strings are compared through anchors: of all ``ANCHOR``-byte pieces inside a string, the one
with the smallest hash. Equal strings have equal anchors, wherever they stand, so only runs of
strings around repeated anchors need to be compared at all.

1. Find repeated anchors; a bit table of bounded size tells them to every task. A text of
   which no anchor repeats is left alone from here on. Hashes travel in sorted lists of four bytes
   each, and the table comes back in finished parts.
2. Runs of strings with one anchor and the same bytes are compared as a whole: all but the first
   are repeats. This settles copies of any number with one row each.
3. Where runs share an anchor but differ, at the edges of repeated passages, the first of each kind
   is compared string by string. Few of these strings repeat, so a second bit table, of repeated
   strings, leaves only those to be looked up by their hashes.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.llm.joins import sized
from trackstats.llm.words import _STEP_BACK, byte_codes, mix, powers, text_chunks
from trackstats.sources.scratch import RunTables

LENGTH = 100
ANCHOR = 40
TABLE_BITS = 28
PART_BITS = 10
LISTED_HASHES = 2_000_000
LISTS = "part int, hashes binary"


class Runs:
    """Finds the anchors of all strings of a chunk of texts, and the runs of strings that share one."""

    def __init__(self) -> None:
        self.codes = byte_codes(np.ones(256, bool), lower=False)
        self.up = self.down = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> None:
        if len(self.up) <= len(data):
            self.up, self.down = powers(len(data) + 1), powers(len(data) + 1, _STEP_BACK)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[: len(data)], out=self.total[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start to its end."""
        return mix((self.total[ends] - self.total[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """(anchor hash, hash of the run, row, first string, number of strings) of every run."""
        self.load(data)
        if len(data) < LENGTH:
            return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
        at = np.arange(len(data) - ANCHOR + 1)
        pieces = self.hash(at, at + ANCHOR)
        # the smaller place breaks ties, so equal strings choose the same piece
        least = (pieces & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        width, reach = LENGTH - ANCHOR + 1, 1
        while reach * 2 <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        rest = width - reach
        least = np.minimum(least[: len(least) - rest], least[rest:])
        anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        inside = np.zeros(len(data) + 1, np.int64)
        whole = np.diff(offsets) >= LENGTH
        np.add.at(inside, offsets[:-1][whole], 1)
        np.add.at(inside, offsets[1:][whole] - LENGTH + 1, -1)
        starts = np.flatnonzero(np.cumsum(inside)[: len(anchors)] > 0)
        if not len(starts):
            return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
        chosen = anchors[starts]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(starts) != 1)]))
        first, last = starts[new], starts[np.append(new[1:] - 1, len(starts) - 1)]
        content = mix(self.hash(first, last + LENGTH) + (chosen[new] - first).astype(np.uint64))
        rows = np.searchsorted(offsets, first, "right") - 1
        return pieces[chosen[new]], content, rows, first - offsets[rows], last - first + 1


def _marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the place of each hash is set in a table of bits."""
    place = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return ((table[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1)).astype(bool)


def _hash_lists(found: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Hashes by their first ``PART_BITS`` bits, as lists of the next 32; repeated ones are listed twice."""

    def listed() -> pa.RecordBatch:
        hashes, times = np.unique(np.concatenate(waiting) >> np.uint64(32 - PART_BITS), return_counts=True)
        hashes = np.repeat(hashes, np.minimum(times, 2))
        bounds = np.searchsorted(hashes, np.arange((1 << PART_BITS) + 1, dtype=np.uint64) << np.uint64(32))
        parts = np.flatnonzero(np.diff(bounds))
        rest = hashes.astype(np.uint32)
        lists = [rest[bounds[part] : bounds[part + 1]].tobytes() for part in parts]
        return pa.record_batch({"part": pa.array(parts, pa.int32()), "hashes": pa.array(lists, pa.binary())})

    waiting, size = [], 0
    for hashes in found:
        waiting.append(hashes)
        size += len(hashes)
        if size >= LISTED_HASHES:
            yield listed()
            waiting, size = [], 0
    if size:
        yield listed()


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs = Runs()
    return _hash_lists(
        runs(data, offsets)[0] for batch in batches for _, _, data, offsets in text_chunks(batch.column("text"))
    )


def _table_part(part: tuple, lists: pa.Table) -> pa.Table:
    """The bits of one part of the table."""
    hashes = np.sort(np.frombuffer(b"".join(lists.column("hashes").to_pylist()), np.uint32))
    bits = np.zeros(1 << (TABLE_BITS - PART_BITS), bool)
    bits[hashes[1:][hashes[1:] == hashes[:-1]] >> np.uint32(32 - TABLE_BITS + PART_BITS)] = True
    return pa.table({"part": pa.array([part[0].as_py()], pa.int32()), "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def _repeated(lists: DataFrame) -> np.ndarray:
    """A table of bits, set at the places of hashes that occur more than once in ``lists`` (part, hashes)."""
    table = np.zeros((1 << PART_BITS, 1 << (TABLE_BITS - PART_BITS - 3)), np.uint8)
    found = lists.groupBy("part").applyInArrow(_table_part, "part int, bits binary").toArrow()
    for part, bits in zip(*(column.to_pylist() for column in found.columns)):
        table[part] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1).view(np.uint64)


def _candidates(table):
    """Runs around repeated anchors; those that the same text had before are marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = Runs()
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for start, _, data, offsets in text_chunks(batch.column("text")):
                anchor, content, rows, first, strings = runs(data, offsets)
                keep = np.flatnonzero(_marked(table.value, anchor))
                anchor, content, rows, first, strings = (x[keep] for x in (anchor, content, rows, first, strings))
                before = np.ones(len(keep), bool)
                before[np.unique(mix(content + rows.astype(np.uint64)), return_index=True)[1]] = False
                yield pa.record_batch(
                    {
                        "anchor": anchor.view(np.int64), "content": content.view(np.int64),
                        "doc_id": pa.array(ids[start + rows], pa.int64()), "first": pa.array(first, pa.int32()),
                        "strings": pa.array(strings, pa.int32()), "before": before,
                    }
                )

    return run


def _listed_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(doc_id, starts, hashes) of the strings in the listed runs of each text."""
    runs = Runs()
    for batch in batches:
        for row in range(batch.num_rows):
            runs.load(np.frombuffer((batch.column("text")[row].as_py() or "").encode(), np.uint8))
            listed = batch.column("runs")[row].as_py()
            at = np.sort(np.concatenate([np.arange(x["first"], x["first"] + x["strings"]) for x in listed]))
            yield batch.column("doc_id")[row].as_py(), at, runs.hash(at, at + LENGTH)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _hash_lists(hashes for _, _, hashes in _listed_strings(batches))


def _repeated_strings(table):
    """The listed strings that may occur more than once; those that the same text had before are marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, at, hashes in _listed_strings(batches):
            keep = _marked(table.value, hashes)
            at, hashes = at[keep], hashes[keep]
            before = np.ones(len(at), bool)
            before[np.unique(hashes, return_index=True)[1]] = False
            yield pa.record_batch(
                {
                    "string": hashes.view(np.int64), "doc_id": pa.array([doc_id] * len(at), pa.int64()),
                    "first": pa.array(at, pa.int32()), "before": before,
                }
            )

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the listed runs from each text: first string in the upper half, number of strings in the lower."""
    for batch in batches:
        out = []
        for doc_id, text, listed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs"))):
            data = (text or "").encode()
            kept, at, spans = [], 0, 0
            for first, end in sorted((x >> 32, (x >> 32) + (x & 0xFFFFFFFF) + LENGTH - 1) for x in listed or ()):
                if first > at or (first == at and not spans):
                    spans += 1
                    kept.append(data[at:first])
                at = max(at, end)
            kept.append(data[at:])
            left = b"".join(kept)
            out.append((doc_id, len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest()))
        names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
        kinds = (pa.int64(),) * 4 + (pa.string(),)
        yield pa.record_batch([pa.array([x[k] for x in out], kind) for k, kind in enumerate(kinds)], names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_bytes, n_removed, n_spans, kept_sha256.

    A string is a repeat when it also starts in a text of a smaller doc_id or earlier in the same
    text; removed strings still count as earlier ones. NULL reads as the empty text. Texts shorter than
    ``LENGTH`` bytes stay whole. Rows of one doc_id are one text's copies and lose the same strings.
    Other columns are not read.
    """
    spark = docs.sparkSession
    scratch = RunTables(spark, "repeats")
    texts = docs.select("doc_id", "text")
    table = spark.sparkContext.broadcast(_repeated(texts.select("text").mapInArrow(_anchors, LISTS)))
    found, _ = scratch.write(
        texts.mapInArrow(
            _candidates(table), "anchor long, content long, doc_id long, first int, strings int, before boolean"
        ),
        "candidates",
    )
    fresh = found.where("not before")
    # runs of equal content have equal anchors
    owners = fresh.groupBy("content").agg(F.min("doc_id").alias("owner"))
    is_owner = F.col("doc_id") == F.col("owner")
    owned, _ = scratch.write(
        fresh.join(owners, "content").select(
            "doc_id", "first", "strings", *(F.when(is_owner, F.col(c)).alias(c) for c in ("anchor", "content"))
        ),
        "owned",
    )
    owning = owned.where("anchor IS NOT NULL")
    differing = (
        owning.groupBy("anchor").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a != b").select("anchor")
    )
    edges = owning.join(differing, "anchor", "left_semi")
    listed, _ = scratch.write(
        edges.groupBy("doc_id").agg(F.collect_list(F.struct("first", "strings")).alias("runs")), "edges"
    )
    with_edges = texts.join(sized(listed), "doc_id")
    again = spark.sparkContext.broadcast(_repeated(with_edges.mapInArrow(_strings, LISTS)))
    strings, _ = scratch.write(
        with_edges.mapInArrow(_repeated_strings(again), "string long, doc_id long, first int, before boolean"), "strings"
    )
    earliest = strings.groupBy("string").agg(F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("times"))
    repeated = strings.join(earliest.where("times > 1"), "string").where("before or doc_id > owner")
    removed = (
        found.where("before").select("doc_id", "first", "strings")
        .unionByName(owned.where("anchor IS NULL").select("doc_id", "first", "strings"))
        .unionByName(repeated.select("doc_id", "first", F.lit(1).alias("strings")))
    )
    run = F.shiftleft(F.col("first").cast("long"), 32) + F.col("strings")
    runs = removed.groupBy("doc_id").agg(F.collect_list(run).alias("runs"))
    return texts.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
