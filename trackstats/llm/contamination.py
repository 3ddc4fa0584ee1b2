"""Find benchmark items inside training texts with a generalised suffix automaton.

The automaton holds every run of words of every item in one graph. Feeding it the words of a text
keeps, at every word, the longest run ending there that also occurs in an item. Where that run
reaches the window length, the window's words are hit and the state names the items holding it.

Words travel as hashes. Most of a text is skipped before the automaton sees it: a window can only
lie where each pair of neighbouring words also occurs in some item.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.llm.words import Words, byte_codes, shingles, text_chunks
from trackstats.sources.scratch import RunTables

WINDOW = 13
BLOCK_WORDS = 100_000


def plain_words() -> np.ndarray:
    """Codes under which a word is a run of digits, letters a-z in any case and non-ASCII bytes."""
    is_word = np.zeros(256, bool)
    is_word[48:58] = is_word[65:91] = is_word[97:123] = is_word[128:] = True
    return byte_codes(is_word)


class SuffixAutomaton:
    """All runs of words of several items; each item is a list of word hashes."""

    def __init__(self, items: list[list[int]], window: int = WINDOW) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        ends = []
        for words in items:
            last, path = 0, []
            for word in words:
                last = self._extend(last, word)
                path.append(last)
            ends.append(path)
        #: items holding the runs of a state, for states that hold a run of window length
        self.holders: list[set[int] | None] = [None] * len(self.link)
        #: (words, item) of items shorter than a window, at the state of their whole text
        self.whole: dict[int, list[tuple[int, int]]] = {}
        for item, words in enumerate(items):
            if 0 < len(words) < window:
                state = self._at(words)
                self.whole.setdefault(state, []).append((len(words), item))
            state = 0
            for word in words:
                state = self.next[state][word]
                above = state
                while above > 0 and self.length[above] >= window:
                    held = self.holders[above]
                    if held is None:
                        held = self.holders[above] = set()
                    if item in held:
                        break
                    held.add(item)
                    above = self.link[above]

    def _at(self, words: list[int]) -> int:
        state = 0
        for word in words:
            state = self.next[state][word]
        return state

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._split(last, word, known)
        state = self._add(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last != -1:
            known = self.next[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[state] = known if exact else self._split(last, word, known)
        return state

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter runs of ``known`` that continue ``last`` a state of their own."""
        copy = self._add(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = copy
        while last != -1 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(first word, end word, item) of every window of an item that occurs in ``words``."""
        state = matched = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            matched += 1
            if matched >= self.window:
                holder = state
                while self.length[self.link[holder]] >= self.window:
                    holder = self.link[holder]
                for item in self.holders[holder]:
                    yield at - self.window, at, item
            above = state if self.whole else 0
            while above > 0:
                for length, item in self.whole.get(above, ()):
                    if length <= matched:
                        yield at - length, at, item
                above = self.link[above]


def item_blocks(items: DataFrame, block_words: int = BLOCK_WORDS) -> list[tuple[list[str], list[list[int]]]]:
    """The items' ids and word hashes in blocks of about ``block_words`` words, read one by one."""
    words, blocks, size = Words(plain_words()), [([], [])], 0
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        for _, _, data, offsets in text_chunks(pa.array([text], pa.string())):
            hashes = words(data, offsets)[0].tolist()
            if not hashes:
                continue
            if size and size + len(hashes) > block_words:
                blocks.append(([], []))
                size = 0
            blocks[-1][0].append(item_id or "")
            blocks[-1][1].append(hashes)
            size += len(hashes)
    return blocks


def _sorted_has(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(values), bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


def _match_block(block, with_text: bool, window: int):
    """Add the hits of one block of items to each text's hit word ranges and items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, items = block.value
        automaton = SuffixAutomaton(items, window)
        pairs = [shingles(np.array(x, np.uint64), 2) for x in items if len(x) > 1]
        pairs = np.unique(np.concatenate(pairs)) if pairs else np.empty(0, np.uint64)
        singles = np.unique(np.array([x[0] for x in items if len(x) == 1], np.uint64))
        words = Words(plain_words())
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                hashes, bounds, starts, ends = words(data, offsets)
                joined = np.zeros(len(hashes) + 1, bool)
                if len(hashes) > 1:
                    joined[1:-1] = _sorted_has(pairs, shingles(hashes, 2))
                    joined[bounds] = False
                single = _sorted_has(singles, hashes) if len(singles) else np.zeros(len(hashes), bool)
                live = joined[1:] | joined[:-1] | single
                rows = batch.slice(first, end - first)
                old_spans, old_items = rows.column("spans").to_pylist(), rows.column("items").to_pylist()
                spans, found, sizes = [], [], np.diff(bounds)
                for row in range(end - first):
                    a, b = bounds[row], bounds[row + 1]
                    hit, names = np.zeros(b - a, bool), set(old_items[row])
                    for begin, stop in old_spans[row] and [(x["begin"], x["stop"]) for x in old_spans[row]]:
                        hit[begin:stop] = True
                    at = np.flatnonzero(live[a:b])
                    if len(at):
                        breaks = np.flatnonzero((np.diff(at) > 1) | ~joined[a + at[1:]]) + 1
                        for run_at in np.split(at, breaks):
                            begin = run_at[0]
                            for x, y, item in automaton.matches(hashes[a + begin : a + run_at[-1] + 1].tolist()):
                                hit[begin + x : begin + y] = True
                                names.add(ids[item])
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
                    spans.append([{"begin": int(x), "stop": int(y)} for x, y in zip(edges[::2], edges[1::2])])
                    found.append(sorted(names))
                out = {
                    "doc_id": rows.column("doc_id"),
                    "text": rows.column("text"),
                    "n_words": pa.array(sizes, pa.int64()),
                    "spans": pa.array(spans, _SPANS),
                    "items": pa.array(found, pa.list_(pa.string())),
                }
                if with_text:
                    out["kept_text"] = pa.array(_cut(rows.column("text"), data, offsets, bounds, starts, ends, spans))
                yield pa.record_batch(out if with_text else {k: v for k, v in out.items() if k != "text"})

    return run


_SPANS = pa.list_(pa.struct([("begin", pa.int64()), ("stop", pa.int64())]))
_SCHEMA = "n_words long, spans array<struct<begin:long,stop:long>>, items array<string>"


def _cut(column, data, offsets, bounds, starts, ends, spans) -> list[str | None]:
    """The texts without their hit words, each span cut from its first word to its last."""
    kept = []
    for row, text in enumerate(column.to_pylist()):
        if not spans[row]:
            kept.append(text)
            continue
        parts, at = [], offsets[row]
        for span in spans[row]:
            parts.append(data[at : starts[bounds[row] + span["begin"]]].tobytes())
            at = ends[bounds[row] + span["stop"] - 1]
        parts.append(data[at : offsets[row + 1]].tobytes())
        kept.append(b"".join(parts).decode("utf-8", "replace"))
    return kept


def benchmark_hits(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, with_text: bool = False, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit, spans of hit words, items found in it.

    A word is hit when it lies in an occurrence of ``window`` consecutive words of an item, or of
    the whole item when that is shorter. ``with_text`` adds ``text`` and ``kept_text``, the text
    without its hit spans. ``doc_id`` may be of any type, also a struct of all columns to be kept. NULL and empty texts have no words; items without words match nothing;
    repeated rows give repeated rows. Other columns of both tables are not read.

    One automaton never holds more than about ``block_words`` words of items. Larger benchmarks
    take one pass over the texts per block, each adding to the table the last pass wrote.
    """
    spark = docs.sparkSession
    scratch = RunTables(spark, "contamination")
    found = docs.select(
        "doc_id", "text",
        F.expr("cast(array() as array<struct<begin:long,stop:long>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    blocks = item_blocks(items, block_words)
    for k, block in enumerate(blocks, 1):
        last = k == len(blocks)
        keep_text = with_text or not last
        kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + "text string, " * keep_text + _SCHEMA + ", kept_text string" * keep_text
        found = found.mapInArrow(_match_block(spark.sparkContext.broadcast(block), keep_text, window), kind)
        if not last:
            found, _ = scratch.write(found.drop("kept_text"), "found")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["begin"])
    return found.withColumn("n_hit", hit)


def contaminated(share_percent: int = 5) -> F.Column:
    """Whether hit words reach ``share_percent`` of a text's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * share_percent)
