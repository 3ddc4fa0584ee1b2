"""Results that must not depend on the size of a label, a chain of artists or how a table is stored."""

import os
import random

from pyspark.sql import functions as F

from tests.helpers import same_rows, spark_rows
from trackstats import jobs
from trackstats.functions import genre_family, last_word
from trackstats.operators.graph import connected_components
from trackstats.plans import prepare
from trackstats.schemas import RAW_TRACKS_SCHEMA
from trackstats.sources.export_text import parse_records
from trackstats.streaming.sources import read_table_stream


def test_a_shuffled_chain_is_one_component(spark):
    ids = list(range(300))
    random.Random(5).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(900, 901), (None, 5)], "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in [*ids, 900, 901, 950]], "node long")
    found = {r["component"]: r["count"] for r in connected_components(nodes, edges).groupBy("component").count().collect()}
    assert found == {0: 300, 900: 2, 950: 1}


def test_long_labels_are_read(spark):
    label = "a" * 100_000
    df = spark.createDataFrame([(label + " pop",), (label,)], "label string")
    got = df.select(last_word(F.col("label")), genre_family(F.col("label"))).collect()
    assert [tuple(r) for r in got] == [("pop", "pop"), (label, label)]


def test_numbers_must_fit_their_column(spark):
    names = [f.name for f in RAW_TRACKS_SCHEMA.fields]
    cases = [
        ("duration", "9223372036854775807", None), ("duration", "9223372036854775808", "duration"),
        ("duration", "9007199254740993.0", None), ("duration", "5.5", "duration"),
        ("valence", "1e400", "valence"), ("valence", "1e-3", None), ("duration", '"5\n"', "duration"),
    ]
    text = [",".join(names)]
    for column, value, _ in cases:
        text += ",".join({"id": "x", column: value}.get(n, "") for n in names).split("\n")
    lines = spark.createDataFrame([(1, k, t) for k, t in enumerate(text, 1)], "file_id long, line_no int, text string")
    got = [r["bad_column"] for r in parse_records(lines).orderBy("line_no").collect()]
    assert got == [bad for _, _, bad in cases]


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    raw = jobs.read_raw_tracks(spark, os.path.join(data_root, "sf0.001"))
    raw.repartition(3).write.parquet(str(tmp_path / "raw_tracks.parquet"))
    stream = read_table_stream(spark, str(tmp_path), "raw_tracks.parquet", RAW_TRACKS_SCHEMA)
    query = stream.writeStream.format("memory").queryName("folder_rows").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("folder_rows").count() == raw.count()


def test_the_csv_export_cleans_to_the_same_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    want = prepare.clean_tracks(jobs.read_raw_tracks(spark, data_dir))
    assert same_rows(spark_rows(jobs.clean_raw_csv_export(spark, data_dir)), spark_rows(want))
