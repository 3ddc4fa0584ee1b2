"""SimHash fingerprints of texts in Spark SQL functions only, and search among them.

Every word of a text votes on 64 signed bits with the bits of its hash; longer words weigh more,
since the short words of a language are in all its texts. Texts with mostly the same words get
fingerprints that differ in few bits.

The votes of two bits share one 64-bit sum, so a fingerprint takes 32 plain sums that combine before
they shuffle, whatever the length of a text.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackstats.llm.joins import sized
from trackstats.sources.scratch import RunTables

BITS = 64
TWO_VOTES = (1 << 32) + 1
ROWS_PER_RANGE = 2_000
MOST_RANGES = 10_000


def _weight(word: Column) -> Column:
    """Votes of a word: one up to three characters, then ever more up to twelve."""
    extra = F.greatest(F.least(F.char_length(word), F.lit(12)) - 3, F.lit(0))
    return F.when(word == "", 0).otherwise(extra * extra + 1).cast("long")


def fingerprints(texts: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """One row per distinct ``keys`` with a 64-bit fingerprint (long) for each text column.

    ``columns`` maps text columns to the names of their fingerprints. NULL, empty and blank
    texts have fingerprint 0. A text may weigh up to 2 ** 32 votes.
    """
    names = list(columns)
    versions = F.array(*(F.struct(F.lit(k).alias("version"), F.col(c).alias("text")) for k, c in enumerate(names)))
    words = (
        texts.select(*keys, F.explode(versions).alias("v"))
        .select(*keys, "v.version", F.explode(F.split(F.lower(F.coalesce("v.text", F.lit(""))), r"\s+")).alias("word"))
        .select(*keys, "version", F.xxhash64("word").alias("hash"), _weight(F.col("word")).alias("weight"))
    )
    votes = words.groupBy(*keys, "version").agg(
        F.sum("weight").alias("all"),
        *(
            F.sum(F.shiftright("hash", k).bitwiseAND(F.lit(TWO_VOTES)) * F.col("weight")).alias(f"votes{k}")
            for k in range(BITS // 2)
        ),
    )
    bits = F.lit(0).cast("long")
    for k in range(BITS // 2):
        low, high = F.col(f"votes{k}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"votes{k}", 32)
        for votes_for, bit in ((low, k), (high, k + 32)):
            value = (1 << bit) - (1 << 64 if bit == 63 else 0)
            bits = bits + F.when(votes_for * 2 > F.col("all"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long"))
    return (
        votes.select(*keys, "version", bits.alias("bits"))
        .groupBy(*keys)
        .agg(*(F.max(F.when(F.col("version") == k, F.col("bits"))).alias(columns[c]) for k, c in enumerate(names)))
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two texts' weighted words from their fingerprints, 0 to 1."""
    differing = F.bit_count(a.bitwiseXOR(b))
    return F.greatest(F.cos(differing * (3.141592653589793 / BITS)), F.lit(0.0))


def id_range(docs: DataFrame) -> Column:
    """Number of the range a doc_id lies in; ranges are cut at quantiles, so gaps between ids do not matter.

    A range has about ``ROWS_PER_RANGE`` rows, more only when that would take over ``MOST_RANGES``.
    """
    ranges = min(docs.count() // ROWS_PER_RANGE + 1, MOST_RANGES)
    shares = [k / ranges for k in range(1, ranges)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 10 * ranges)).first()[0] if shares else None
    if not cuts:
        return F.lit(0)
    bounds = F.lit(sorted(set(cuts))).cast("array<long>")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))))

    def search(at: Column, step: Column) -> Column:
        return F.when(F.get(bounds, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at)

    return F.aggregate(steps, F.lit(0), search)


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``next_id`` and ``next_text`` of the next larger doc_id.

    The largest doc_id is followed by the smallest. Ids are cut into ranges of about
    equal numbers of rows; each range also gets a copy of the next range's first row, so no task
    sorts more than its own range.
    """
    ranged = docs.withColumn("_range", id_range(docs)).withColumn("_guard", F.lit(False))
    heads = ranged.groupBy("_range").agg(F.min("doc_id").alias("doc_id"))
    by_range = Window.orderBy("_range")
    whole = by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = heads.select(
        "doc_id", F.coalesce(F.lag("_range").over(by_range), F.last("_range").over(whole)).alias("_range")
    )
    guards = docs.join(sized(before), "doc_id").select(*docs.columns, "_range", F.lit(True).alias("_guard"))
    order = Window.partitionBy("_range").orderBy("_guard", "doc_id", "text")
    return (
        ranged.unionByName(guards)
        .withColumn("next_id", F.lead("doc_id").over(order))
        .withColumn("next_text", F.lead("text").over(order))
        .where(~F.col("_guard"))
        .drop("_range", "_guard")
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How well fingerprints recognise a text whose last quarter was replaced.

    Per doc_id of ``docs`` (doc_id, text): n_chars, the digest of the edited text, both fingerprints
    as 16 hexadecimal digits, and the likeness of the text's own fingerprint to that of the edited
    text and of the next document. The edited text ends in the first characters of the next
    document. NULL reads as the empty text; rows that repeat wholly are one document.
    """
    texts = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    size = F.char_length("text")
    moved = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - moved), F.substring("next_text", F.lit(1), moved))
    texts = texts.select("doc_id", "next_id", "text", size.cast("long").alias("n_chars"), edited.alias("edited"))
    texts = texts.withColumn("edited_sha256", F.sha2("edited", 256))
    scratch = RunTables(docs.sparkSession, "fingerprints")
    made, _ = scratch.write(
        fingerprints(texts, ["doc_id", "next_id", "n_chars", "edited_sha256"], {"text": "own", "edited": "changed"}),
        "fingerprints",
    )
    following = made.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next")).dropDuplicates(["next_id"])
    return made.join(following, "next_id", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.lpad(F.hex("own"), 16, "0").alias("fingerprint"),
        F.lpad(F.hex("changed"), 16, "0").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def within_radius(queries: DataFrame, entries: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """(query_id, entry_id, distance) of all entries at most ``radius`` bits from a query.

    Both inputs have (id, fingerprint long). The bits are cut into ``blocks``; two fingerprints that
    differ in ``radius`` bits agree in all but ``radius`` blocks. One table per choice of agreeing
    blocks finds them by equality, so every match is found. NULL fingerprints match nothing.
    """
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    kept = [sum(masks[k] for k in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    signed = [x - (1 << 64) if x >> 63 else x for x in kept]
    tables = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(x).cast("long")) for x in signed)))

    def placed(frame: DataFrame, name: str) -> DataFrame:
        return frame.where(F.col("fingerprint").isNotNull()).select(
            F.col("id").alias(f"{name}_id"), F.col("fingerprint").alias(name), tables.alias("table", "block")
        )

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("entry"))).cast("int")
    found = placed(queries, "query").join(placed(entries, "entry"), ["table", "block"])
    return found.where(distance <= radius).select("query_id", "entry_id", distance.alias("distance")).distinct()
