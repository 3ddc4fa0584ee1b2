"""The text operators applied to the tables of a folder, one function per query.

Each function takes a session and a folder holding ``documents.parquet``, ``labels.parquet``,
``benchmark.parquet`` and ``pages.parquet`` and returns the operator's whole result.
"""

import os
import posixpath
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstats.llm import (
    anomalies,
    clusters,
    contamination,
    crossentropy,
    fingerprints,
    interactions,
    jaccard,
    pages,
    pieces,
    pseudonyms,
    repeats,
    resampling,
    toxicity,
)
from trackstats.sources.scratch import RunTables

KEY_CONF = "trackstats.pseudonym.key"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{table}.parquet"))


def held_out() -> Column:
    """One document in five, never used to learn from labels."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def pseudonym_key(spark: SparkSession) -> str:
    """The configured key, or a new one that links values within this run only."""
    return spark.conf.get(KEY_CONF, None) or secrets.token_hex(16)


def vocabulary_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, learned from the labels of four in five."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    grammar = toxicity.learn_grammar(docs, read(spark, folder, "labels").where(~held_out()))
    return toxicity.toxicity_scores(docs, grammar).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def private_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its private values replaced by pseudonyms."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and which items they come from."""
    hits = contamination.benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        contamination.contaminated().alias("contaminated"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as vocabulary pieces, with its next best segmentations."""
    return pieces.encode_texts(read(spark, folder, "documents"), pieces.Vocabulary.load(vocabulary_file()))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are nine tenths the same."""
    return jaccard.similar_text_groups(read(spark, folder, "documents"))


def recognised_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of the same text with its last quarter replaced."""
    return fingerprints.edited_fingerprints(read(spark, folder, "documents"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as good, outside the held-out fifth."""
    return read(spark, folder, "labels").where((F.col("quality") == 1) & ~held_out()).select("doc_id")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn to resemble the good ones, as many as the labels' share of good documents."""
    known = read(spark, folder, "labels").where(~held_out())
    share = known.agg(F.avg("quality")).first()[0] or 0.0
    return resampling.resample(read(spark, folder, "documents"), good_documents(spark, folder), float(share))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-entropy of every document under models of good and of all documents."""
    return crossentropy.cross_entropy_difference(read(spark, folder, "documents"), good_documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    texts = pages.main_text(read(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occurred before."""
    return repeats.remove_repeats(read(spark, folder, "documents"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether it is kept, calibrated on four in five labels.

    The counts are written once, so that texts are read once.
    """
    counts = anomalies.rule_statistics(read(spark, folder, "documents"))
    statistics, _ = RunTables(spark, "rule-counts").write(counts, "counts")
    judge = anomalies.fit_judge(statistics, read(spark, folder, "labels").where(~held_out()))
    return anomalies.judge_documents(statistics, judge).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "anomaly"),
    )


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, its squared distance, and digests and inertia of the clusters."""
    found = clusters.cluster_vectors(read(spark, folder, "embeddings"))
    per_cluster = found.centroids.select(
        "cluster",
        F.expr("try_cast(inertia AS long)").alias("cluster_inertia"),
        F.expr("try_cast(total_inertia AS long)").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    return found.assignments.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove at each step of each order, per language."""
    cells = interactions.failure_cells(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return interactions.audit_filters(cells, "ABCDE")
