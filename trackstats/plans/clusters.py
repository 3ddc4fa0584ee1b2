"""Clusters of tracks by audio profile, with scaling, start and end fixed.

Each round is one aggregate over the distinct profiles; only the centres, a few numbers each, come
back to the driver.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstats.plans.similar import audio_profiles
from trackstats.schemas import AUDIO_FEATURES
from trackstats.sources.scratch import RunTables

Centre = list[float]


def _nearest(centres: list[Centre]) -> Column:
    """Struct of squared distance and number of the nearest centre, the lower number of equally near ones.

    The centres are one constant, so every round runs the code compiled for the first.
    """

    def squared(centre: Column) -> Column:
        gaps = F.zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
        return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap)

    known = F.array(*[F.array(*map(F.lit, centre)) for centre in centres])
    return F.array_min(F.transform(known, lambda c, n: F.struct(squared(c).alias("squared"), n.alias("cluster"))))


def _moved(profiles: DataFrame, centres: list[Centre]) -> list[Centre]:
    """The mean of each centre's tracks; a centre without tracks stays."""
    sums = [F.sum(F.col("profile")[i] * F.col("tracks")) for i in range(len(AUDIO_FEATURES))]
    placed = profiles.select("profile", "tracks", _nearest(centres)["cluster"].alias("cluster"))
    rows = placed.groupBy("cluster").agg(F.sum("tracks"), *sums).collect()
    means = {cluster: [x / tracks for x in totals] for cluster, tracks, *totals in rows}
    return [means.get(number, centre) for number, centre in enumerate(centres)]


def track_feature_clusters_fixed(raw: DataFrame, k: int = 8, tolerance: float = 0.01) -> DataFrame:
    """(id, cluster, distance): the nearest of ``k`` centres for every track with a full profile.

    Features are scaled to mean 0 and standard deviation 1 over all tracks. The first ``k`` tracks by
    id with different profiles are the first centres. Rounds end after the first in which no centre
    moves by more than ``tolerance``. Equal profiles are counted once per round with their number.
    """
    tables = RunTables(raw.sparkSession, "track-clusters")
    tracks, _ = tables.write(audio_profiles(raw), "profiles")
    scales = tracks.agg(*[F.avg(f) for f in AUDIO_FEATURES], *[F.stddev_pop(f) for f in AUDIO_FEATURES]).first()
    if scales[0] is None:
        return tracks.select("id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    means, deviations = scales[: len(AUDIO_FEATURES)], scales[len(AUDIO_FEATURES) :]
    scaled = F.array(*[(F.col(f) - m) / (d or 1.0) for f, m, d in zip(AUDIO_FEATURES, means, deviations)])
    same = tracks.groupBy(*AUDIO_FEATURES).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("tracks"))
    profiles, path = tables.write(same.select("first", "tracks", scaled.alias("profile")), "distinct")
    centres = [r["profile"] for r in profiles.orderBy("first").limit(k).collect()]
    moving = True
    while moving:
        before, centres = centres, _moved(profiles, centres)
        moving = any(math.dist(a, b) > tolerance for a, b in zip(before, centres))
    tables.remove(path)
    nearest = tracks.select("id", scaled.alias("profile")).select("id", _nearest(centres).alias("_nearest"))
    return nearest.select("id", "_nearest.cluster", F.sqrt("_nearest.squared").alias("distance"))
