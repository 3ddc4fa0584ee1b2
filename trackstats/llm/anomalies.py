"""Quality rules with an isolation forest for what the rules miss.

Each text gets counts such as repeated lines and symbols. Two fixed rules reject texts that are too
short or repeat themselves. The others are judged by an isolation forest: random splits of the
counts' ratios part an unusual text from good ones after few steps, so a short path means an
anomaly. How short a path must be for rejection is calibrated on all labelled documents.

Words are runs of characters other than space and U+0009 to U+000D, upper and lower case apart.
NULL reads as the empty text, which has no words and fails the rules. Rows are judged one by one:
repeated rows, rows without doc_id and very long texts need no special care, further columns are
ignored, and an empty table gives an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstats.llm.words import Words, byte_codes, mix, shingles, text_chunks

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_capitals", "n_marks",
)
WINDOW = 5
SYMBOLS, CAPITALS, MARKS = b"#*$%&|<>", bytes(range(65, 91)), b".,;:!?"
SPACES = b" \t\n\x0b\x0c\r"


def _codes(outside: bytes) -> np.ndarray:
    """Codes under which a run holds any bytes but those of ``outside``."""
    inside = np.ones(256, bool)
    inside[list(outside)] = False
    return byte_codes(inside, lower=False)


def _first_of_row(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: whether it is the first of its kind in its row, and how often the row holds it."""
    keys = mix(hashes + mix(rows.astype(np.uint64) + np.uint64(1)))
    _, first, which, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(keys), bool)
    is_first[first] = True
    return is_first, times[which]


def _chunk_counts(data: np.ndarray, offsets: np.ndarray, words: Words, lines: Words) -> dict[str, np.ndarray]:
    """All counts of the rows of one chunk of bytes."""
    n_rows = len(offsets) - 1

    def held(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Sum of ``values`` between neighbouring ``bounds``."""
        total = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=total[1:])
        return np.diff(total[bounds])

    def bytes_of(kinds: bytes) -> np.ndarray:
        chosen = np.zeros(256, bool)
        chosen[list(kinds)] = True
        return held(chosen[data], offsets)

    hashes, at, starts, _ = words(data, offsets)
    rows = np.repeat(np.arange(n_rows), np.diff(at))
    new_word, _ = _first_of_row(hashes, rows)

    repeated = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes) >= WINDOW:
        windows = np.flatnonzero(rows[: 1 - WINDOW] == rows[WINDOW - 1 :])
        _, times = _first_of_row(shingles(hashes, WINDOW)[windows], rows[windows])
        again = windows[times > 1]
        np.add.at(repeated, again, 1)
        np.subtract.at(repeated, again + WINDOW, 1)

    line_hashes, line_at, line_starts, line_ends = lines(data, offsets)
    line_rows = np.repeat(np.arange(n_rows), np.diff(line_at))
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    new_line, _ = _first_of_row(line_hashes[filled], line_rows[filled])
    n_lines = np.bincount(line_rows[filled], minlength=n_rows)

    starts_char = (data & 0xC0) != 0x80
    in_word = ~np.isin(data, np.frombuffer(SPACES, np.uint8))
    return {
        "n_words": np.diff(at),
        "word_chars": held(starts_char & in_word, offsets),
        "n_symbols": bytes_of(SYMBOLS),
        "n_dup_lines": n_lines - np.bincount(line_rows[filled][new_line], minlength=n_rows),
        "n_repeat_words": held(np.cumsum(repeated)[:-1] > 0, at),
        "n_distinct_words": held(new_word, at),
        "n_capitals": bytes_of(CAPITALS),
        "n_marks": bytes_of(MARKS),
    }


def rule_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of each whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, lines = Words(_codes(SPACES)), Words(_codes(b"\n"))
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch["text"]):
                counts = _chunk_counts(data, offsets, words, lines)
                ids = batch["doc_id"].slice(first, end - first)
                arrays = [pa.array(counts[name].astype(np.int64)) for name in COUNTS]
                yield pa.RecordBatch.from_arrays([ids, *arrays], names=["doc_id", *COUNTS])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {id_type}", *(f"{name} long" for name in COUNTS)])
    return docs.select("doc_id", "text").mapInArrow(count, schema)


def base_failed() -> Column:
    """Whether a text has under 10 words, or over a fifth of its words in repeated five-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _ratios(counts: pd.DataFrame) -> np.ndarray:
    """What the forest splits on: shares of each text that do not depend on its length.

    Repeated lines and words are left to the fixed rules, as many good texts hold a few.
    """
    words, chars = counts["n_words"].clip(lower=1), counts["word_chars"].clip(lower=1)
    return np.column_stack(
        [
            counts["word_chars"] / words,
            counts["n_symbols"] / words,
            # a text of n words has about n ** 0.8 different ones
            counts["n_distinct_words"] / words**0.8,
            counts["n_capitals"] / chars,
            counts["n_marks"] / words,
        ]
    )


def expected_path(n: np.ndarray) -> np.ndarray:
    """Mean depth at which one of ``n`` points stands alone after random splits."""
    n = np.asarray(n, float)
    harmonic = np.log(np.maximum(n - 1, 1)) + np.euler_gamma
    return np.where(n > 2, 2 * harmonic - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


@dataclass
class Forest:
    """Random split trees in flat arrays, one row a tree; leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    path: np.ndarray
    depth: int
    usual: float

    @classmethod
    def fit(cls, points: np.ndarray, trees: int = 100, tree_rows: int = 256, seed: int = 1) -> "Forest":
        """Grow ``trees`` trees, each on ``tree_rows`` random points (all, when there are fewer)."""
        rng = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(points))
        depth = max(1, int(np.ceil(np.log2(max(tree_rows, 2)))))
        nodes = 2 ** (depth + 1) - 1
        shape = (trees, nodes)
        feature, threshold = np.zeros(shape, np.int16), np.zeros(shape)
        left = np.tile(np.arange(nodes, dtype=np.int16), (trees, 1))
        right, path = left.copy(), np.zeros(shape)
        for tree in range(trees):
            open_nodes = [(0, 0, points[rng.choice(len(points), tree_rows, replace=False)])]
            while open_nodes:
                node, level, inside = open_nodes.pop()
                low, high = (inside.min(axis=0), inside.max(axis=0)) if len(inside) else (np.zeros(1), np.zeros(1))
                varied = np.flatnonzero(high > low)
                if level == depth or len(varied) == 0:
                    path[tree, node] = level + expected_path(len(inside))
                    continue
                chosen = rng.choice(varied)
                cut = rng.uniform(low[chosen], high[chosen])
                feature[tree, node], threshold[tree, node] = chosen, cut
                left[tree, node], right[tree, node] = 2 * node + 1, 2 * node + 2
                below = inside[:, chosen] <= cut
                open_nodes += [(2 * node + 1, level + 1, inside[below]), (2 * node + 2, level + 1, inside[~below])]
        return cls(feature, threshold, left, right, path, depth, max(float(expected_path(tree_rows)), 1.0))

    def score(self, points: np.ndarray) -> np.ndarray:
        """0 to 1 for each point; above one half, its mean path is shorter than usual."""
        total, rows = np.zeros(len(points)), np.arange(len(points))
        for tree in range(len(self.path)):
            node = np.zeros(len(points), np.int16)
            for _ in range(self.depth):
                below = points[rows, self.feature[tree, node]] <= self.threshold[tree, node]
                node = np.where(below, self.left[tree, node], self.right[tree, node])
            total += self.path[tree, node]
        return 2.0 ** (-total / len(self.path) / self.usual)


@dataclass
class Judge:
    """A forest and the anomaly score from which a text is rejected."""

    forest: Forest
    cut: float


def anomaly_score(forest: Forest) -> Column:
    """Anomaly score of a row of counts."""

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(forest.score(_ratios(pd.concat(columns, axis=1, keys=COUNTS))))

    return score(*[F.col(name) for name in COUNTS])


def _drawn(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, drawn by hash: the same ones however the table is partitioned.

    A first cut at a hash value leaves a few more than needed, so tasks do not each send ``most`` rows.
    """
    place = F.pmod(F.xxhash64("doc_id", *COUNTS), F.lit(1 << 40))
    share = min(1.0, 1.2 * most / max(rows.count(), 1))
    return rows.where(place < int(share * (1 << 40))).orderBy(place, "doc_id", *COUNTS).limit(most)


def fit_judge(
    statistics: DataFrame, labels: DataFrame, sample_rows: int = 20_000, bins: int = 1000, good_weight: float = 10.0
) -> Judge | None:
    """Grow a forest on the corpus and calibrate the score from which to reject.

    ``labels`` has doc_id and quality (1 good, 0 bad). Texts that fail the base rules take no part.
    The forest sees at most ``sample_rows`` of the others, drawn by a hash of their ids. All labelled
    ones decide the cut: of ``bins`` scores, the one with the greatest share of bad texts rejected
    less ``good_weight`` times the share of good ones; ties go to the higher score. Without texts
    there is no judge; without bad ones nothing is rejected.
    """
    passed = statistics.where(~base_failed())
    drawn = _drawn(passed, sample_rows).toPandas()
    if drawn.empty:
        return None
    forest = Forest.fit(_ratios(drawn))
    known = passed.join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
    place = F.floor(anomaly_score(forest) * bins).cast("int")
    counted = known.groupBy(place.alias("place")).agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad")
    )
    table = counted.toPandas().set_index("place").reindex(range(bins + 2), fill_value=0)
    rejected = table[::-1].cumsum() / table.sum().clip(lower=1)
    gain = rejected["bad"] - good_weight * rejected["good"]
    return Judge(forest, float(gain.idxmax()) / bins)


def judge_documents(statistics: DataFrame, judge: Judge | None) -> DataFrame:
    """The counts with base_failed, anomaly (NULL without a judge) and kept."""
    score = F.lit(None).cast("double") if judge is None else anomaly_score(judge.forest)
    rejected = F.lit(False) if judge is None else F.col("anomaly") >= judge.cut
    return (
        statistics.withColumn("base_failed", base_failed())
        .withColumn("anomaly", score)
        .withColumn("kept", ~F.col("base_failed") & ~rejected)
    )
