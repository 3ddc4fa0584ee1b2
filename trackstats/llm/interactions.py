"""How document filters interact: what each one removes, in every order they could run in.

Every document fails some set of the filters, its mask. Documents with the same mask behave alike, so
a part of the corpus comes down to one cell of counts per mask. A walk through all subsets of the
filters, each differing from the one before in a single filter (a Gray code), keeps for every cell the
number of active filters it fails. A cell leaves the survivors when that number leaves zero and comes
back when it returns there. The survivors of all subsets are stored, and every step of every order is
the difference of two of them.

A NULL text is the empty text. A NULL language counts as the empty one. Copies are rows whose text a
row with a smaller doc_id has anywhere in the table; among rows that also share the doc_id one is the
first, and a missing doc_id is greater than any other. An empty table gives no parts. Further columns
are ignored.
"""

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("docs", "good", "toxic")
STEP_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters(text: Column, words: Column) -> dict[str, Column]:
    """When a text fails each filter: too short, repetitive, in capitals, with symbols."""
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.char_length(text),
        "D": F.rlike(text, F.lit("[#$%&*|]")),
    }


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, docs, good, toxic): documents per language and set of failed filters.

    Bit i of ``mask`` stands for filter i in alphabetical order, the last being the one against
    copies. ``labels`` has doc_id, quality and toxic; a doc_id labelled twice counts by its greater labels.

    Copies need no join: rows are first counted per text digest, language and labels, which merges
    copies before they are shuffled. The first row of each digest then moves one document from the
    cell that fails as a copy to the one that does not.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    filters = text_filters(F.col("text"), F.col("words"))
    mask = sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(filters.values())), F.lit(0))
    copy = 1 << len(filters)
    known = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    facts = (
        docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
        .withColumn("words", words)
        .select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))
        .join(known, "doc_id", "left")
        .withColumn("good", F.coalesce("good", F.lit(False)))
        .withColumn("toxic", F.coalesce("toxic", F.lit(False)))
    )
    cell = ("part", "mask", "good", "toxic")
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", *cell)
    alike = facts.groupBy("digest", *cell).agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
    firsts = alike.groupBy("digest").agg(F.min("first").alias("first")).select("first.*")
    moves = [
        alike.select("part", (F.col("mask") + copy).alias("mask"), "good", "toxic", "n"),
        firsts.select("part", (F.col("mask") + copy).alias("mask"), "good", "toxic", F.lit(-1).cast("long").alias("n")),
        firsts.select(*cell, F.lit(1).cast("long").alias("n")),
    ]
    counted = moves[0].unionByName(moves[1]).unionByName(moves[2])
    n = F.col("n")
    return (
        counted.groupBy("part", "mask")
        .agg(
            F.sum(n).alias("docs"),
            F.sum(F.when(F.col("good"), n).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), n).otherwise(0)).alias("toxic"),
        )
        .where("docs > 0")
    )


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Summed ``counts`` of the cells that pass all filters of each subset, by subset number."""
    failing = [np.flatnonzero((masks >> bit) & 1) for bit in range(filters)]
    active_failures = np.zeros(len(masks), np.int64)
    running = counts.sum(axis=0)
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    states[0], subset = running, 0
    for step in range(1, 1 << filters):
        bit = (step & -step).bit_length() - 1
        subset ^= 1 << bit
        cells = failing[bit]
        if subset >> bit & 1:
            active_failures[cells] += 1
            running = running - counts[cells[active_failures[cells] == 1]].sum(axis=0)
        else:
            active_failures[cells] -= 1
            running = running + counts[cells[active_failures[cells] == 0]].sum(axis=0)
        states[subset] = running
    return states


def order_steps(states: np.ndarray, letters: Sequence[str]) -> Iterator[tuple]:
    """(filter_order, step, *STEP_COLUMNS) for every step of every order of the filters."""
    everything = len(states) - 1
    steps, shapley = [], dict.fromkeys(range(len(letters)), 0)
    for order in permutations(range(len(letters))):
        name, before = "".join(letters[bit] for bit in order), 0
        for step, bit in enumerate(order, 1):
            after = before | 1 << bit
            removed, good_lost, toxic_lost = states[before] - states[after]
            failing = states[0, 0] - states[1 << bit, 0]
            only = states[everything ^ 1 << bit, 0] - states[everything, 0]
            shapley[bit] += removed
            steps.append((name, step, bit, states[after, 0], removed, failing - removed, only, good_lost, toxic_lost))
            before = after
    for name, step, bit, *counts in steps:
        yield name, step, *map(int, counts), int(shapley[bit])


def audit_filters(cells: DataFrame, letters: Sequence[str]) -> DataFrame:
    """What each filter does at every step of every order, per part.

    ``cells`` has part, mask and the MEASURES, one row per part and mask: at most 2 ** filters rows of
    a part meet in a task. ``kept`` documents remain after the step, ``removed`` ones leave at it,
    ``redundant`` ones fail the filter but left before, ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are the labelled ones removed. ``shapley`` sums the filter's
    removed documents over all orders; divided by their number it is its fair share.
    """

    def walk(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        states = survivors(rows["mask"].to_numpy(), rows[list(MEASURES)].to_numpy(np.int64), len(letters))
        table = pd.DataFrame(order_steps(states, letters), columns=["filter_order", "step", *STEP_COLUMNS])
        table.insert(0, "part", key[0])
        return table

    counts = ", ".join(f"{name} long" for name in STEP_COLUMNS)
    return cells.groupBy("part").applyInPandas(walk, f"part string, filter_order string, step int, {counts}")
