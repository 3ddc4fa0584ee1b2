"""Reading text flags as numbers without failing under ANSI mode."""

from pyspark.sql import Column


def as_number(text: Column) -> Column:
    """DOUBLE value of numeric text (``'0'``, ``'1'``, ``'0.5'``); other text gives NULL."""
    return text.try_cast("double")


def as_truncated_int(text: Column) -> Column:
    """Numeric text truncated toward zero to INT, as a non-ANSI cast reads it; else NULL."""
    return as_number(text).try_cast("int")
