"""Turn raw documents into encoded training text, stage by stage.

Each stage takes what the stage before it kept. ``run`` writes every stage's result as Parquet
under the session's checkpoint folder and reads it back, so a lost executor repeats at most one
stage, and deletes it once the next stage has been written.
"""

import posixpath
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackstats.llm import contamination, jaccard, pieces, pseudonyms, queries, toxicity
from trackstats.sources.scratch import RunTables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity grammar finds more likely toxic than not."""
    grammar = toxicity.learn_grammar(docs, queries.read(spark, sf_dir, "labels").where(~queries.held_out()))
    return toxicity.toxicity_scores(docs, grammar, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group sharing four fifths of its five-word shingles.

    Rows are told apart by a number of their own, written down with them, so rows without a doc_id
    or with the same one are grouped like any others. The smallest doc_id is first, none is last.
    """
    tables = RunTables(spark, "near-copies")
    rows, _ = tables.write(docs.withColumn("_row", F.monotonically_increasing_id()), "rows", "zstd")
    groups = jaccard.similar_text_groups(
        rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words=5, similarity=Fraction(4, 5)
    ).select(F.col("doc_id").alias("_row"), "component_id")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    firsts = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(place)["_row"].alias("_row"))
    return rows.join(firsts, "_row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of which benchmark passages make up a twentieth or more; cut them from others.

    All columns travel with their text, so rows without a doc_id or with the same one are judged like
    any others. Where a text was cut, n_chars is counted anew.
    """
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("doc_id"), "text")
    hits = contamination.benchmark_hits(rows, queries.read(spark, sf_dir, "benchmark"), with_text=True)
    columns = {c: F.col("doc_id")[c] for c in others} | {"text": F.col("kept_text")}
    if "n_chars" in columns:
        known = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(F.col("n_hit") > 0, F.char_length("kept_text").cast(known)).otherwise(columns["n_chars"])
    return hits.where(~contamination.contaminated()).select(*[columns[c].alias(c) for c in docs.columns])


def hide_private_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace private values by pseudonyms that keep their format."""
    return pseudonyms.pseudonymise(docs, queries.pseudonym_key(spark)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts into vocabulary pieces."""
    return pieces.encode_texts(docs, pieces.Vocabulary.load(queries.vocabulary_file()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("private values", hide_private_values),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded documents of ``sf_dir`` after all stages."""
    docs, last = spark.read.parquet(posixpath.join(sf_dir, "documents.parquet")), None
    tables = RunTables(spark, "corpus")
    for name, stage in STAGES:
        docs, path = tables.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if last:
            tables.remove(last)
        last = path
    return docs
