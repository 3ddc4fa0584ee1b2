"""Exact n-gram Jaccard join: which texts share almost all of their word shingles.

Every text becomes the set of its distinct word shingles, held as 64-bit hashes. Texts with equal
sets collapse first. Two different sets can only reach the similarity when they share what this
join looks them up by:

* small sets (light) post every subset left after removing the elements two similar sets may
  differ in; similar sets have such a subset in common. A set that may miss nothing posts itself,
  since a set of one element more may still be similar;
* larger sets (heavy) post their rarest elements, so few that a similar set must hold one of
  them, and are found by scanning the list of every posted element. Shingles of frequent words come
  late in that order and shingles repeated all over the corpus last, so lists stay short. Where two
  sets first meet tells how many elements they cannot share, and so does a short sketch of each set, so
the join itself drops most pairs that only come near the similarity.

The size where light ends and heavy begins is the one with the least rows to read, counted over
all small sets. Candidate pairs are then compared by sketches that grow with their sets, a few bits
an element, and what is left is checked on whole sets.

Groups of thousands of near copies are linked without emitting all their pairs. At first a list
compares its members with a few pivots only. Members that this leaves apart from their list's
largest component are then compared with the whole list, so no link between two components is
missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstats.llm.joins import sized
from trackstats.llm.words import Words, mix, shingles, spaced_words, text_chunks
from trackstats.operators.graph import connected_components
from trackstats.sources.scratch import RunTables

COMMON_ROWS = 500_000
PIVOTS = 16
SKETCH_WORDS = 8
PROFILE_BITS = 2


def _word_rows(column: pa.Array, words: Words) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, word hashes of each row) for runs of rows."""
    for first, _, data, offsets in text_chunks(column):
        hashes, bounds, _, _ = words(data, offsets)
        yield first, [hashes[a:b] for a, b in zip(bounds, bounds[1:])]


def _locally_repeated(size: int):
    """Count the words of a chunk, and its shingles that several texts share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(spaced_words())
        for batch in batches:
            for _, rows in _word_rows(batch.column("text"), words):
                for is_word, values in ((True, rows), (False, [np.unique(shingles(x, size)) for x in rows])):
                    found, counts = np.unique(np.concatenate(values), return_counts=True)
                    often = counts > 2
                    yield pa.record_batch(
                        {
                            "is_word": np.full(often.sum(), is_word),
                            "hash": found[often].view(np.int64),
                            "times": counts[often].astype(np.int64),
                        }
                    )

    return run


class Rarity:
    """Orders shingles from rare to common; any two sets order the elements they share alike."""

    def __init__(self, counted) -> None:
        def table(rows) -> tuple[np.ndarray, np.ndarray]:
            keys, times = rows["hash"].to_numpy(np.int64).view(np.uint64), rows["times"].to_numpy(float)
            order = np.argsort(keys)
            return keys[order], np.log(times[order])

        self.words = table(counted[counted["is_word"]])
        self.shingles = table(counted[~counted["is_word"]])

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> np.ndarray:
        keys, values = table
        if not len(keys):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return np.where(keys[at] == hashes, values[at], 0.0)

    def order(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(distinct shingles of a text in the order of their hashes, their ranks by rarity)."""
        elements, firsts = np.unique(shingles(words, size), return_index=True)
        single = self._find(self.words, words)
        span = min(size, len(words))
        expected = sum(single[firsts + k] for k in range(span))
        repeated = self._find(self.shingles, elements)
        return elements, np.argsort(np.where(repeated > 0, 1000 + repeated, expected), kind="stable")


def count_common(texts: DataFrame, size: int, scratch: RunTables) -> Rarity:
    """Frequent words and widely shared shingles with their approximate counts.

    Only the order in which sets post elements depends on them, never the result. At most about
    twice ``COMMON_ROWS`` are kept: a total of n repeats holds at most n / t values of t or more.
    """
    counted, path = scratch.write(
        texts.mapInArrow(_locally_repeated(size), "is_word boolean, hash long, times long")
        .groupBy("is_word", "hash")
        .agg(F.sum("times").alias("times"))
        .where(F.col("times") >= 16),
        "common",
    )
    totals = counted.groupBy("is_word").agg(F.sum("times").alias("total"))
    kept = counted.join(F.broadcast(totals), "is_word").where(F.col("times") * COMMON_ROWS >= F.col("total"))
    rarity = Rarity(kept.select("is_word", "hash", "times").toPandas())
    scratch.remove(path)
    return rarity


def _may_miss(n: int, similarity: Fraction) -> int:
    """How many of n elements may be missing from a set that is similar enough."""
    return n - -(-n * similarity.numerator // similarity.denominator)


def _parities(elements: np.ndarray, words: int) -> np.ndarray:
    """A sketch of 64-bit words whose bit k tells whether the number of elements with hash k is odd.

    An element that only one of two sets has turns one bit, so two sets differ in at least as many
    elements as bits.
    """
    bits = (elements % np.uint64(64 * words)).astype(np.int64)
    return np.packbits((np.bincount(bits, minlength=64 * words) & 1).astype(bool)).view(np.int64)


def _profile(elements: np.ndarray) -> np.ndarray:
    """A sketch of at least ``PROFILE_BITS`` bits an element; its length is a power of two."""
    words = -(-len(elements) * PROFILE_BITS // 64)
    return _parities(elements, 1 << max(words - 1, 0).bit_length())


def _posted_sets(size: int, similarity: Fraction, common):
    """Per text: set size, digest, short and long sketch, rarest elements, digests of subsets if small."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(spaced_words())
        for batch in batches:
            for first, rows in _word_rows(batch.column("text"), words):
                sizes, digests, sketches, profiles, rare, subsets = [], [], [], [], [], []
                for row in rows:
                    elements, order = common.value.order(row, size) if len(row) else (row, row)
                    spread = mix(elements ^ np.uint64(0x5851F42D4C957F2D))
                    digest = spread.sum(dtype=np.uint64)
                    missing = _may_miss(len(elements), similarity)
                    sizes.append(len(elements))
                    digests.append(digest)
                    sketches.append(_parities(elements, SKETCH_WORDS))
                    profiles.append(_profile(elements))
                    rare.append(elements[order[: missing + 1]].view(np.int64))
                    smaller = digest - spread if missing else spread[:0]
                    subsets.append(mix(np.append(smaller, digest)).view(np.int64) if missing <= 1 else None)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id")[first : first + len(rows)],
                        "n": pa.array(sizes, pa.int64()),
                        "digest": mix(np.array(digests, np.uint64)).view(np.int64),
                        "sketch": pa.array(sketches, pa.list_(pa.int64())),
                        "profile": pa.array(profiles, pa.list_(pa.int64())),
                        "rare": pa.array(rare, pa.list_(pa.int64())),
                        "subsets": pa.array(subsets, pa.list_(pa.int64())),
                    }
                )

    return run


def _whole_sets(size: int):
    """Per text: its digest and all elements."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(spaced_words())
        for batch in batches:
            for first, rows in _word_rows(batch.column("text"), words):
                sets = [np.unique(shingles(x, size)).view(np.int64) for x in rows]
                yield pa.record_batch(
                    {
                        "digest": batch.column("digest")[first : first + len(rows)],
                        "elements": pa.array(sets, pa.list_(pa.int64())),
                    }
                )

    return run


def _light_limit(sets: DataFrame) -> int:
    """The set size up to which subsets cost fewer rows to read than lists of rare elements."""
    small = sets.where(F.col("subsets").isNotNull())

    def cost(column: str) -> DataFrame:
        posts = small.select("n", F.explode(column).alias("post")).groupBy("post", "n").count()
        lengths = posts.groupBy("post").agg(F.sum("count").alias("length"))
        return posts.join(lengths, "post").groupBy("n").agg(
            F.sum(F.col("count") * F.least("length", F.lit(PIVOTS))).alias(column)
        )

    sizes = sorted(cost("subsets").join(cost("rare"), "n").collect())
    best, limit, saved = 0, 0, 0
    for n, by_subsets, by_lists in sizes:
        saved += by_lists - by_subsets
        if saved > best:
            best, limit = saved, n
    return limit


def _reaches(shared: Column, a_n: Column, b_n: Column, similarity: Fraction) -> Column:
    return shared * similarity.denominator >= (a_n + b_n - shared) * similarity.numerator


def _may_differ_in(elements: Column, a_n: Column, b_n: Column, similarity: Fraction) -> Column:
    """Whether sets of these sizes can be similar enough though only one of them has each of ``elements``."""
    over, under = similarity.denominator, similarity.numerator
    return elements * (over + under) <= (a_n + b_n) * (over - under)


def _turned(a: Column, b: Column) -> Column:
    """Number of bits in which two profiles differ; the longer one is folded to the length of the other."""
    length = F.least(F.size(a), F.size(b))

    def folded(profile: Column, at: Column) -> Column:
        return F.aggregate(
            F.sequence(at, F.size(profile) - 1, length), F.lit(0).cast("long"), lambda x, k: x.bitwiseXOR(profile[k])
        )

    return F.aggregate(
        F.sequence(F.lit(0), length - 1), F.lit(0), lambda n, at: n + F.bit_count(folded(a, at).bitwiseXOR(folded(b, at)))
    )


def _pairs(lists: DataFrame, similarity: Fraction) -> DataFrame:
    """(a, b), a < b, of different labels that share a list, may reach the similarity, and one of which is ``leading``.

    All sets post in one order, so whatever two sets post before the first element they share is
    missing from the other set. A similar pair therefore meets on a list where both stand early, and
    only such meetings count. Nor do meetings of sets whose sketches differ in too many bits.
    """
    left, right = lists.where("leading").alias("l"), lists.alias("r")
    small, large = F.least("l.n", "r.n"), F.greatest("l.n", "r.n")
    over, under = similarity.denominator, similarity.numerator
    turned = sum(F.bit_count(F.col("l.sketch")[k].bitwiseXOR(F.col("r.sketch")[k])) for k in range(SKETCH_WORDS))
    may_differ_in = partial(_may_differ_in, a_n=F.col("l.n"), b_n=F.col("r.n"), similarity=similarity)
    return (
        left.join(
            right,
            (F.col("l.post") == F.col("r.post"))
            & (F.col("l.label") != F.col("r.label"))
            & ((F.col("l.digest") < F.col("r.digest")) | ~F.col("r.leading"))
            & (small * over >= large * under)
            & may_differ_in(F.col("l.at") + F.col("r.at"))
            & may_differ_in(turned),
        )
        .select(F.least("l.digest", "r.digest").alias("a"), F.greatest("l.digest", "r.digest").alias("b"))
        .distinct()
    )


def _similar(
    pairs: DataFrame, texts: DataFrame, sets: DataFrame, size: int, similarity: Fraction, scratch: RunTables
) -> DataFrame:
    """The (a, b) pairs whose whole sets reach the similarity, as a written table."""

    def paired(pairs: DataFrame) -> DataFrame:
        return sized(pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct())

    met, met_path = scratch.write(pairs, "met")
    profiles = sets.select("digest", "n", "profile").join(paired(met), "digest")
    pairs, pairs_path = scratch.write(
        met.join(profiles.toDF("a", "a_n", "a_profile"), "a")
        .join(profiles.toDF("b", "b_n", "b_profile"), "b")
        .where(_may_differ_in(_turned(F.col("a_profile"), F.col("b_profile")), F.col("a_n"), F.col("b_n"), similarity))
        .select("a", "b").distinct(),
        "pairs",
    )
    wanted = sized(sets.select("digest", "doc_id").join(paired(pairs), "digest"))
    elements, elements_path = scratch.write(
        texts.join(wanted, "doc_id").select("digest", "text")
        .mapInArrow(_whole_sets(size), "digest long, elements array<long>"),
        "elements",
    )
    shared = F.size(F.array_intersect("a_elements", "b_elements"))
    links, _ = scratch.write(
        pairs.join(elements.toDF("a", "a_elements"), "a")
        .join(elements.toDF("b", "b_elements"), "b")
        .select("a", "b", F.size("a_elements").alias("a_n"), F.size("b_elements").alias("b_n"), shared.alias("shared"))
        .where(_reaches(F.col("shared"), F.col("a_n"), F.col("b_n"), similarity))
        .select("a", "b").distinct(),
        "links",
    )
    for path in (met_path, pairs_path, elements_path):
        scratch.remove(path)
    return links


def _labels(links: DataFrame) -> DataFrame:
    """(digest, label) of every linked set."""
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = connected_components(nodes, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return labels.select(F.col("node").alias("digest"), F.col("component").alias("label"))


def similar_text_groups(
    docs: DataFrame, shingle_words: int = 3, similarity: Fraction = Fraction(9, 10)
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Words are runs of characters other than white space, A-Z lower-cased. ``component_id`` is the
    smallest doc_id reachable over links, the row's own included; two texts link when their
    distinct shingles have a Jaccard similarity of at least ``similarity``. A text of fewer words
    than a shingle is one shingle. NULL, empty and blank texts have no shingles and link with
    nothing. Repeated rows give repeated rows; other columns of ``docs`` are not read. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    scratch = RunTables(spark, "jaccard")
    common = spark.sparkContext.broadcast(count_common(texts.select("text"), shingle_words, scratch))
    sets, _ = scratch.write(
        texts.mapInArrow(
            _posted_sets(shingle_words, similarity, common),
            "doc_id long, n long, digest long, sketch array<long>, profile array<long>, rare array<long>, "
            "subsets array<long>",
        ),
        "sets",
    )

    firsts, _ = scratch.write(
        sets.where(F.col("n") > 0).groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "firsts"
    )
    distinct_sets = sets.join(sized(firsts), ["digest", "doc_id"])
    limit = _light_limit(distinct_sets)
    light_posts = distinct_sets.where(F.col("n") <= limit).select(
        F.explode("subsets").alias("post"), F.lit(0).alias("at"), "digest", "n"
    )
    meets_heavy = F.col("n") * similarity.denominator >= (limit + 1) * similarity.numerator
    heavy_posts = distinct_sets.where(meets_heavy).select(F.posexplode("rare").alias("at", "post"), "digest", "n")
    posts = light_posts.unionByName(heavy_posts.select("post", "at", "digest", "n"))
    shared = posts.groupBy("post").count().where(F.col("count") > 1).select("post")
    sketches = distinct_sets.select("digest", "sketch")
    members, members_path = scratch.write(posts.join(shared, "post").join(sketches, "digest"), "members")
    lengths = members.groupBy("post").agg(F.count(F.lit(1)).alias("length"))
    long_lists = members.join(lengths.where(F.col("length") > PIVOTS), "post")
    # a pivot of a long list also leads the shorter lists it is on, so near copies meet the same few pivots everywhere
    is_pivot = F.pmod(F.xxhash64("digest"), F.lit(1 << 32)) * F.col("length") <= PIVOTS << 32
    pivoted = members.join(lengths, "post").withColumns({"leading": is_pivot, "label": F.col("digest")})
    check = partial(_similar, texts=texts, sets=distinct_sets, size=shingle_words, similarity=similarity, scratch=scratch)
    links = check(_pairs(pivoted, similarity))
    labels, labels_path = scratch.write(_labels(links), "labels")

    labelled = long_lists.join(labels, "digest", "left").withColumn("label", F.coalesce("label", "digest"))
    main = (
        labelled.groupBy("post", "label").count()
        .groupBy("post").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    )
    apart = labelled.join(main, "post").withColumn("leading", F.col("label") != F.col("main"))
    more = check(_pairs(apart, similarity))
    groups, _ = scratch.write(_labels(links.unionByName(more)).join(firsts, "digest"), "groups")
    for path in (members_path, labels_path):
        scratch.remove(path)
    smallest = groups.groupBy("label").agg(F.min("doc_id").alias("group_id"))
    linked = groups.join(smallest, "label").select("digest", "group_id")
    ids = firsts.join(linked, "digest", "left").select(
        "digest", F.coalesce("group_id", "doc_id").alias("group_id")
    )
    return sets.select("doc_id", "n", "digest").join(ids, "digest", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("group_id", "doc_id").alias("component_id"),
    )
