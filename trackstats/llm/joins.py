"""Joins that send a small side to every task only after counting it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_JOIN_ROWS = 1_000_000


def sized(side: DataFrame, most_rows: int = SMALL_JOIN_ROWS) -> DataFrame:
    """``side`` marked for broadcast when it has at most ``most_rows`` (narrow) rows, else as it is."""
    return F.broadcast(side) if side.count() <= most_rows else side
