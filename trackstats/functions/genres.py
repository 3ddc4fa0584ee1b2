"""Genre label expressions.

A genre label is free text such as ``deep house`` or ``k-pop``. Its words are maximal runs of
letters and digits, where a hyphen between two letters joins them (``k-pop`` is one word) and any
other character separates (``r&b`` is ``r`` and ``b``). The family of a label is its last word when
that word is one of the families, else the whole label.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackstats.vocab import GENRE_FAMILIES

# Possessive runs, so that a label of any length is read without recursion.
WORD_PATTERN = r"[\p{L}\p{N}]++(?:(?<=\p{L})-(?=\p{L})[\p{L}\p{N}]++)*+"


def label_words(label: Column) -> Column:
    """ARRAY<STRING> of the label's words; empty when it has none, NULL for a NULL label."""
    return F.regexp_extract_all(label, F.lit(WORD_PATTERN), 0)


def last_word(label: Column) -> Column:
    """The label's last word, NULL when it has none (``---``, the empty string) or is NULL."""
    return F.try_element_at(label_words(label), F.lit(-1))


def genre_family(label: Column, families: Iterable[str] = GENRE_FAMILIES) -> Column:
    """The last word when it is one of ``families`` (case-sensitive), else the whole label."""
    word = last_word(label)
    return F.when(word.isin(list(families)), word).otherwise(label)
