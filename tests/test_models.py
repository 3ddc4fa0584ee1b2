"""Models score every track or artist once, and find relations planted in made-up tracks."""

import os
import random

import pytest
from pyspark.sql import functions as F

from trackstats import jobs
from trackstats.plans import models
from trackstats.schemas import AUDIO_FEATURES


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up tracks: popularity follows energy, and rock artists are louder in energy than pop artists.

    Some artists have no genre label; their names tell the family that was meant.
    """
    rng = random.Random(5)
    rows = []
    for k in range(600):
        artist = k % 60
        family = ("rock", "pop")[artist % 2]
        features = {f: rng.random() for f in AUDIO_FEATURES}
        features["energy"] = rng.uniform(0.55, 1.0) if family == "rock" else rng.uniform(0.0, 0.45)
        popularity = round(10 + 80 * features["energy"] + rng.uniform(-3, 3))
        label = None if artist % 4 >= 2 and artist < 30 else f"indie {family}"
        released = rng.randrange(40 * 365) * 86_400_000
        rows.append((f"t{k}", *features.values(), popularity, rng.choice(["album", "single"]), released, f"{family} {artist}", label))
    kinds = ", ".join(f"{f} double" for f in AUDIO_FEATURES)
    return spark.createDataFrame(
        rows, f"id string, {kinds}, popularity int, album_type string, release_date long, artist_name string, genre_id string"
    ).cache()


def test_popularity_model_finds_a_planted_relation(planted):
    profiles = models.track_profiles(planted)
    train, test = (profiles.where(F.pmod(F.crc32("id"), F.lit(4)) != 0), profiles.where(F.pmod(F.crc32("id"), F.lit(4)) == 0))
    scored = models.fit_popularity_model(train).transform(test)
    error, spread = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("popularity"))), F.stddev("popularity")).first()
    assert error < 3 and spread > 15


def test_hit_classifier_finds_planted_hits(planted):
    scored = models.hit_track_classifier(planted).collect()
    hits = [r for r in scored if r.is_hit]
    assert len(scored) == 600 and 50 < len(hits) < 250
    assert sum(r.predicted_hit for r in hits) >= 0.85 * len(hits)
    assert sum(r.predicted_hit == r.is_hit for r in scored) >= 0.92 * len(scored)


def test_family_classifier_names_the_planted_family(planted):
    predicted = models.genre_family_classifier(planted).collect()
    assert {r.artist_name for r in predicted} == {
        r.artist_name for r in planted.where("genre_id is null").select("artist_name").distinct().collect()
    }
    assert {r.artist_name.split()[0] for r in predicted} == {"rock", "pop"}
    assert all(r.predicted_family == r.artist_name.split()[0] for r in predicted)


def test_clusters_cover_every_profiled_track(spark, data_root):
    raw = jobs.read_raw_tracks(spark, os.path.join(data_root, "sf0.01"))
    profiles = models.track_profiles(raw)
    clusters = models.track_feature_clusters(raw, k=5)
    assert clusters.count() == profiles.count() == clusters.select("id").distinct().count()
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= set(range(5))


def test_popularity_model_held_out_not_worse_than_mean(spark, data_root):
    raw = jobs.read_raw_tracks(spark, os.path.join(data_root, "sf0.01"))
    profiles = models.track_profiles(raw).where(F.col("release_year").isNotNull())
    train, test = profiles.randomSplit([0.8, 0.2], seed=3)
    model = models.fit_popularity_model(train)
    mean = train.agg(F.avg("popularity")).first()[0]
    scored = model.transform(test).where(F.col("popularity").isNotNull())
    errors = scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("popularity")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("popularity")) ** 2)).alias("mean"),
    ).first()
    assert errors.model <= errors.mean * 1.02


def test_hit_classifier_and_family_classifier_outputs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    hits = jobs.hit_track_classifier(spark, data_dir)
    rows = hits.collect()
    assert all(0.0 <= r.hit_probability <= 1.0 for r in rows)
    assert len(rows) == len({r.id for r in rows})
    raw = jobs.read_raw_tracks(spark, data_dir)
    labelled = models.artist_profiles(raw).where(F.col("family").isNotNull())
    families = {r.family for r in labelled.select("family").distinct().collect()}
    predicted = jobs.genre_family_classifier(spark, data_dir).collect()
    assert all(r.predicted_family in families for r in predicted)
