"""CSV dialects: the lossless hand-over keeps every value; the export dialect reads doubled quotes."""

import os
import tempfile

import pytest

from trackstats import jobs
from trackstats.schemas import RAW_TRACK_COLUMNS, RAW_TRACKS_SCHEMA
from trackstats.sources import files

# Made-up titles for the test, one awkward case each.
AWKWARD = ['a,b', 'q"q', "back\\slash", "  edge  ", "line\nbreak", "", None, "\\N", "ñ 漢字 🎵", '"', " ", "null"]


def test_lossless_csv_round_trip(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(AWKWARD)], "i int, s string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out")
    files.write_csv(df.repartition(3), path, lossless=True)
    back = {r.i: r.s for r in files.read_csv(spark, path, df.schema, lossless=True).collect()}
    assert back == dict(enumerate(AWKWARD))


def test_raw_export_dialect(spark):
    folder = tempfile.mkdtemp(prefix="export-test-")
    values = ["t1", 'The "Best", Live'] + [""] * 29
    line = ",".join('"' + v.replace('"', '""') + '"' if ("," in v or '"' in v) else v for v in values)
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as handle:
        handle.write(",".join(RAW_TRACK_COLUMNS) + "\n" + line + "\n")
    row = files.read_raw_export_csv(spark, folder, RAW_TRACKS_SCHEMA).first()
    assert row.id == "t1" and row.track_name == 'The "Best", Live' and row.genre_id is None


def test_a_csv_table_rejects_malformed_rows(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "")], "i int, s string")
    files.write_csv(df, str(tmp_path / "good"), lossless=True)
    table = files.register_csv_table(spark, "csv_table_test", str(tmp_path / "good"), df.schema, lossless=True)
    assert sorted(map(tuple, files.restore_empty_strings(table).collect())) == [(1, "a"), (2, "")]
    (tmp_path / "bad.csv").write_text("i,s\nnone,a\n")
    table = files.register_csv_table(spark, "csv_table_test", str(tmp_path / "bad.csv"), df.schema, lossless=True)
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|Malformed|FAILED_READ"):
        table.collect()
    spark.sql("DROP TABLE csv_table_test")


def test_each_publication_replaces_the_table(spark, tmp_path):
    for rows in (3, 5):
        got = files.publish_table(spark, spark.range(rows), "published_test", str(tmp_path))
        assert got.count() == rows == spark.table("published_test").count()
    spark.sql("DROP TABLE published_test")


def test_cleaned_files_read_with_inferred_types(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    inferred = jobs.infer_cleaned_schema_round_trip(spark, data_dir)
    cleaned = jobs.cleaned(spark, data_dir)
    assert inferred.columns == cleaned.columns and inferred.count() == cleaned.count()
    types = dict(inferred.dtypes)
    assert (types["artist_name"], types["popularity"], types["energy"]) == ("string", "int", "double")
