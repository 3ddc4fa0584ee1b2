"""Column expressions over track titles. All are JVM built-ins, so they stay in generated code."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_title(title: Column) -> Column:
    """Replace each double quote with a space, then wrap the value in double quotes.

    NULL stays NULL; nothing is trimmed.
    """
    return F.concat(F.lit('"'), F.regexp_replace(title, '"', " "), F.lit('"'))


def normalize_alnum(title: Column) -> Column:
    """Delete every character but ASCII letters, digits and the space, then lower-case.

    Accented letters are deleted, not folded, and nothing is trimmed.
    """
    return F.lower(F.regexp_replace(title, "[^A-Za-z0-9 ]", ""))


def normalize_letters(title: Column) -> Column:
    """As :func:`normalize_alnum`, but digits are deleted too."""
    return F.lower(F.regexp_replace(title, "[^A-Za-z ]", ""))


def title_words(title: Column) -> Column:
    """The words of a title: letters-only normalised text split at every single space.

    Empty pieces from outer or repeated spaces, and the single piece of an empty title, are kept.
    A NULL title gives NULL, so exploding it yields no word.
    """
    return F.split(normalize_letters(title), " ", -1)


def plain_text(text: Column) -> Column:
    """Lower case, without outer spaces and with each run of spaces made one (only U+0020 counts)."""
    return F.trim(F.regexp_replace(F.lower(text), " +", " "))
