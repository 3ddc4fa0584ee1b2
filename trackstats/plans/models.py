"""Models over the catalogue, trained and applied with Spark MLlib on the whole table.

Track profiles are one row per track id whose rows carry all seven audio features (a feature
that disagrees across the id's rows takes its smallest value). Training runs as distributed
MLlib estimators; every track or artist of the table is scored.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import IndexToString, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.functions import genre_family, release_day
from trackstats.operators import top_one_per_group
from trackstats.schemas import AUDIO_FEATURES

HIT_POPULARITY = 70


def track_profiles(raw: DataFrame) -> DataFrame:
    """One row per track id with all seven features: smallest feature values, greatest
    popularity, first album type and earliest release year."""
    complete = raw
    for f in AUDIO_FEATURES:
        complete = complete.where(F.col(f).isNotNull())
    return complete.groupBy("id").agg(
        *[F.min(f).alias(f) for f in AUDIO_FEATURES],
        F.max("popularity").alias("popularity"),
        F.min(F.coalesce("album_type", F.lit("unknown"))).alias("album_type"),
        F.min(F.year(release_day(F.col("release_date")))).alias("release_year"),
    )


def _scaled_features() -> list:
    return [
        VectorAssembler(inputCols=list(AUDIO_FEATURES), outputCol="_raw_features"),
        StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True, withStd=True),
    ]


def track_feature_clusters(raw: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """(id, cluster): k-means over standardised audio profiles of distinct tracks."""
    profiles = track_profiles(raw)
    model = Pipeline(stages=[*_scaled_features(), KMeans(k=k, seed=seed, featuresCol="features")]).fit(profiles)
    return model.transform(profiles).select("id", F.col("prediction").cast("int").alias("cluster"))


def fit_popularity_model(profiles: DataFrame) -> PipelineModel:
    """Linear regression of popularity on audio features, album type and release year."""
    with_year = profiles.where(F.col("popularity").isNotNull())
    stages = [
        StringIndexer(inputCol="album_type", outputCol="_type_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_type_index"], outputCols=["_type_vector"]),
        VectorAssembler(
            inputCols=[*AUDIO_FEATURES, "_type_vector", "release_year"], outputCol="features", handleInvalid="skip"
        ),
        LinearRegression(featuresCol="features", labelCol="popularity", regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(with_year)


def popularity_model(raw: DataFrame) -> DataFrame:
    """(id, popularity, predicted_popularity) for every profiled track with a release year."""
    profiles = track_profiles(raw).where(F.col("release_year").isNotNull())
    model = fit_popularity_model(profiles)
    return model.transform(profiles).select("id", "popularity", F.col("prediction").alias("predicted_popularity"))


def fit_hit_classifier(profiles: DataFrame, threshold: int = HIT_POPULARITY) -> PipelineModel:
    """Logistic regression of popularity above ``threshold`` on standardised audio features."""
    labelled = profiles.where(F.col("popularity").isNotNull()).withColumn(
        "is_hit", (F.col("popularity") > threshold).cast("double")
    )
    stages = [*_scaled_features(), LogisticRegression(featuresCol="features", labelCol="is_hit", regParam=0.01)]
    return Pipeline(stages=stages).fit(labelled)


def hit_track_classifier(raw: DataFrame, threshold: int = HIT_POPULARITY) -> DataFrame:
    """(id, is_hit, hit_probability, predicted_hit) for every profiled track."""
    profiles = track_profiles(raw)
    model = fit_hit_classifier(profiles, threshold)
    scored = model.transform(profiles)
    return scored.select(
        "id",
        (F.col("popularity") > threshold).alias("is_hit"),
        vector_to_array(F.col("probability"))[1].alias("hit_probability"),
        (F.col("prediction") == 1.0).alias("predicted_hit"),
    )


def artist_profiles(raw: DataFrame) -> DataFrame:
    """Per artist: mean audio features of its profiled tracks, and its main family (the family of
    most of its labelled rows, ties to the first name), NULL for artists without any label."""
    credits = raw.where(F.col("artist_name").isNotNull()).select("id", "artist_name", "genre_id").distinct()
    tracks = track_profiles(raw)
    features = (
        credits.select("id", "artist_name").distinct().join(tracks, "id")
        .groupBy("artist_name").agg(*[F.avg(f).alias(f) for f in AUDIO_FEATURES])
    )
    families = (
        credits.where(F.col("genre_id").isNotNull())
        .groupBy("artist_name", "genre_id").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("family", genre_family(F.col("genre_id")))
        .groupBy("artist_name", "family").agg(F.sum("n").alias("n"))
    )
    main = top_one_per_group(families, ["artist_name"], [F.col("n").desc(), F.col("family")])
    return features.join(main.select("artist_name", "family"), "artist_name", "left")


def genre_family_classifier(raw: DataFrame) -> DataFrame:
    """(artist_name, predicted_family) for artists with no genre label, from a multinomial model
    trained on the audio profiles of labelled artists."""
    profiles = artist_profiles(raw)
    labelled = profiles.where(F.col("family").isNotNull())
    indexer = StringIndexer(inputCol="family", outputCol="label").fit(labelled)
    stages = [
        *_scaled_features(),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(labelled))
    unlabelled = profiles.where(F.col("family").isNull())
    named = IndexToString(inputCol="prediction", outputCol="predicted_family", labels=indexer.labels)
    return named.transform(model.transform(unlabelled)).select("artist_name", "predicted_family")
