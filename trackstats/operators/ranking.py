"""Winners per group.

These run on tables that are already aggregated (counts per year and month, per year and family),
so a group holds at most a domain's worth of rows. Spark inserts a partial group limit before the
shuffle for ``rank``/``row_number`` filters, so only candidate winners cross the network.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_ties_per_group(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals their group's greatest value; ties all stay.

    Rows with a NULL key or NULL measure take no part.
    """
    ready = df
    for k in keys:
        ready = ready.where(F.col(k).isNotNull())
    ready = ready.where(F.col(measure).isNotNull())
    window = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
    return ready.withColumn("_rank", F.rank().over(window)).where("_rank = 1").drop("_rank")


def top_one_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per group, the first by ``order`` (give a total order to be deterministic)."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_row", F.row_number().over(window)).where("_row = 1").drop("_row")


def top_n_with_ties(df: DataFrame, keys: Sequence[str], measure: str, n: int) -> DataFrame:
    """Rows ranked ``n`` or better by ``measure`` descending within their group, with a ``rank``.

    ``rank`` is one plus the number of rows of the group with a greater measure, so ties share a
    rank and may take the group past ``n`` rows.
    """
    window = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
    return df.withColumn("rank", F.rank().over(window)).where(F.col("rank") <= n)


def sort_bounded(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort a result that is small by construction (one row per calendar period, month, family).

    The rows move into one partition and are sorted there: a total order without the sampling
    pass a range-partitioned sort runs first. Use it only where the row count cannot grow with
    the catalogue.
    """
    return df.repartition(1).sortWithinPartitions(*order)
