"""Texts within one or two edits of each other, found without comparing all pairs.

Two texts within d edits leave a common text when at most d characters are deleted from each. So each
text is listed under every text that its deletions leave, and only texts listed together are compared.
The number of deletions grows with the square of the length, so texts too long for that are listed
under thirds of themselves: two edits leave one third whole, moved by two characters at most.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = 8  # texts of fewer characters may differ by one edit only
LONG = 60  # from here on thirds are listed; texts up to two characters longer are listed both ways


def _without(text: Column, place: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.char_length(text)))


def _deletions(text: Column) -> Column:
    """Hashes of the text and of all that one deletion (two, if it is not short) leaves."""
    length = F.char_length(text)
    places = F.when(length > 0, F.sequence(F.lit(1), length)).otherwise(F.array().cast("array<int>"))
    once = F.transform(places, lambda i: F.xxhash64(_without(text, i)))
    twice = F.flatten(
        F.transform(
            places,
            lambda i: F.transform(F.sequence(F.lit(1), i), lambda j: F.xxhash64(_without(_without(text, i), j))),
        )
    )
    both = F.when(length >= SHORT, F.concat(once, twice)).otherwise(once)
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), both))


def _third(text: Column, length: Column, number: Column, shift: Column) -> Column:
    """Hash of what ``text`` has where a text of ``length`` characters has its third of that number."""
    start, end = F.floor(number * length / 3), F.floor((number + 1) * length / 3)
    piece = F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int"))
    return F.xxhash64(length, number, piece)


def _own_thirds(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(2)), lambda n: _third(text, F.char_length(text), n, F.lit(0)))


def _possible_thirds(text: Column) -> Column:
    """Hashes under which a text within two edits, and not longer, may have listed its own thirds."""
    shorter, thirds, shifts = (F.sequence(F.lit(a), F.lit(b)) for a, b in ((0, 2), (0, 2), (-2, 2)))
    per_length = F.transform(
        shorter,
        lambda less: F.flatten(
            F.transform(
                thirds,
                lambda n: F.transform(shifts, lambda shift: _third(text, F.char_length(text) - less, n, shift)),
            )
        ),
    )
    return F.array_distinct(F.flatten(per_length))


def close_texts(texts: DataFrame) -> DataFrame:
    """(a, b, edits) for all pairs a < b of the distinct ``text`` values within one or two edits.

    An edit inserts, deletes or replaces a character. Two edits count as close only when both texts
    have at least ``SHORT`` characters.
    """
    length = F.char_length("text")
    listed = texts.where(length <= LONG + 2).select("text", F.explode(_deletions(F.col("text"))).alias("key"))
    long = texts.where(length >= LONG)
    own = long.select("text", F.explode(_own_thirds(F.col("text"))).alias("key"))
    possible = long.select("text", F.explode(_possible_thirds(F.col("text"))).alias("key"))

    allowed = F.when(F.least(F.char_length("a"), F.char_length("b")) < SHORT, 1).otherwise(2)
    edits = F.levenshtein("a", "b", 2)
    by_deletion = listed.withColumnRenamed("text", "a").join(listed.withColumnRenamed("text", "b"), "key")
    by_third = own.withColumnRenamed("text", "a").join(possible.withColumnRenamed("text", "b"), "key")
    ordered = by_third.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return (
        by_deletion.where("a < b")
        .select("a", "b")
        .unionByName(ordered)
        .withColumn("edits", edits)
        .where(F.col("edits").between(1, allowed))
        .distinct()
    )
