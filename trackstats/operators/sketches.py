"""Approximate aggregation for very large catalogues.

Distinct counts use HyperLogLog, quantiles KLL or Greenwald-Khanna summaries; all are built
map-side and merged, so a hot group costs a few kilobytes of shuffle instead of its rows.
Heavy hitters come from Spark's frequent-items sketch, which over-counts a value by at most
3.5 / (tracked items) of all occurrences.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_key(a: Column, b: Column) -> Column:
    """A 64-bit key of a pair with both parts set, NULL otherwise (NULLs are not counted)."""
    return F.when(a.isNotNull() & b.isNotNull(), F.xxhash64(a, b))


def heavy_hitters(values: DataFrame, column: str, rank: int, error: float, limit: int) -> DataFrame:
    """Values whose count may reach the ``rank``-th greatest count, with estimated counts.

    One aggregate over one scan. Enough items are tracked for each estimate to exceed the exact
    count by at most ``error / 2`` of all occurrences. Keeping estimates within ``error / 2`` of all
    occurrences of the ``rank``-th greatest estimate returns every value whose exact count is
    ``error`` of all occurrences above the ``rank``-th exact count, and none that far below it. The
    result is a top report of at most ``limit`` rows, ``limit`` being at least twice ``rank``. NULLs
    are not counted.
    """
    tracked = math.ceil(7 / error)
    summary = values.where(F.col(column).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(column), F.lit(limit), F.lit(tracked)).alias("top"),
        F.count(F.lit(1)).alias("occurrences"),
    )
    at_rank = F.get("top", F.lit(rank - 1))["count"]
    return (
        summary.select(F.explode("top").alias("kept"), at_rank.alias("at_rank"), "occurrences")
        .where(F.col("at_rank").isNull() | (F.col("kept.count") >= F.col("at_rank") - F.col("occurrences") * (error / 2)))
        .select(F.col("kept.item").alias(column), F.col("kept.count").alias("count"))
    )
