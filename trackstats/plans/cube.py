"""Releases broken down by year, album type and genre family, with every subtotal.

Each export is reduced once to cells: one row per year, type and family with its row count and
sketches of its distinct albums, tracks and artists. Cells of later exports are stored beside the
earlier ones, and sketches of several cells merge without counting anything twice, so neither a new
export nor a subtotal reads earlier rows again.
"""

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.functions import genre_family, release_day
from trackstats.operators.sketches import pair_key
from trackstats.plans.approx import HLL_LG_K

DIMENSIONS = ["year_of_release", "album_type", "final_genre"]
COUNTED = ["albums", "tracks", "artists"]


def release_cells(raw: DataFrame) -> DataFrame:
    """One row per year, album type and genre family of the rows with a valence: ``rows`` and sketches."""
    counted = raw.where(F.col("valence").isNotNull()).select(
        F.year(release_day(F.col("release_date"))).alias("year_of_release"),
        "album_type",
        genre_family(F.coalesce("genre_id", F.lit("unknown"))).alias("final_genre"),
        pair_key(F.col("artist_name"), F.col("album_name")).alias("albums"),
        F.col("id").alias("tracks"),
        F.col("artist_name").alias("artists"),
    )
    sketches = [F.hll_sketch_agg(c, HLL_LG_K).alias(c) for c in COUNTED]
    return counted.groupBy(*DIMENSIONS).agg(F.count(F.lit(1)).alias("rows"), *sketches)


def store_cells(cells: DataFrame, folder: str, export: str) -> None:
    """Store the cells of one export beside those of others; storing it again replaces its own only."""
    cells.write.mode("overwrite").parquet(posixpath.join(folder, f"export={export}"))


def release_cube(cells: DataFrame) -> DataFrame:
    """Counts for every subset of the dimensions, named in ``grouped_by``; '' is the grand total.

    Columns outside the subset are NULL. ``rows`` is exact, the other counts are estimates within a
    standard error of 0.8 %.
    """
    names = [F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS]
    estimates = [
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).cast("bigint").alias(c) for c in COUNTED
    ]
    return (
        cells.cube(*DIMENSIONS)
        .agg(F.concat_ws(",", *names).alias("grouped_by"), F.sum("rows").alias("rows"), *estimates)
        .select("grouped_by", *DIMENSIONS, "rows", *COUNTED)
    )
