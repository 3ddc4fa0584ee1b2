"""Reading and writing catalogue files and catalog tables.

CSV comes in two dialects. The raw export doubles a quote inside a quoted field; Spark's default
escapes with a backslash. A default round trip also trims outer spaces, turns empty strings into
NULL and splits values at line breaks, so ``lossless=True`` sets the options that keep every value:
quotes doubled, NULL as an unquoted empty field, the empty string as a quoted one (``""``), no
trimming and multi-line reads. The reader sees a quoted empty field as a one-character marker and
maps it back to the empty string, so only a value made of that single NUL character cannot round
trip. Multi-line reads cannot split one file across tasks, so lossless writers keep many files.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from trackstats.schemas import RAW_TRACKS_SCHEMA

# What a lossless read gives for a quoted empty field, before it is mapped back to ''.
EMPTY_MARKER = "\u0000"


def _lossless_read_options() -> dict[str, str]:
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "emptyValue": EMPTY_MARKER,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    }


def restore_empty_strings(df: DataFrame) -> DataFrame:
    """Map the quoted-empty marker of a lossless read back to the empty string."""
    columns = [
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*columns)


def read_raw_export_csv(spark: SparkSession, path: str, schema: StructType = RAW_TRACKS_SCHEMA) -> DataFrame:
    """Read the raw export CSV: header line, declared schema, quotes escaped by doubling.

    Quoted values may hold line breaks, so records may span lines. An unquoted empty field is NULL, a
    quoted one the empty string; a record that does not fit the schema fails the job.
    """
    reader = spark.read.schema(schema).options(**_lossless_read_options())
    return restore_empty_strings(reader.csv(path))


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, lossless: bool = False
) -> DataFrame:
    """Read CSV with a header and a declared schema; fields that do not parse become NULL.

    Without a schema, types are inferred from the values (one extra pass over the files).
    """
    reader = spark.read
    if lossless:
        reader = reader.options(**_lossless_read_options())
    else:
        reader = reader.option("header", "true")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return restore_empty_strings(df) if lossless else df


def write_csv(df: DataFrame, path: str, lossless: bool = False) -> None:
    """Write CSV files with a header into ``path``, replacing what a previous run wrote there."""
    writer = df.write.mode("overwrite").option("header", "true")
    if lossless:
        writer = writer.options(
            quote='"',
            escape='"',
            emptyValue='""',
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
        )
    writer.csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with a declared schema; missing keys read as NULL."""
    return spark.read.schema(schema).json(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write JSON Lines into ``path``, replacing a previous run; NULL fields are omitted."""
    df.write.mode("overwrite").json(path)


def register_csv_table(
    spark: SparkSession, name: str, path: str, schema: StructType, lossless: bool = False
) -> DataFrame:
    """Register CSV files as an external catalog table (metadata only) and return it."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    options = _lossless_read_options() if lossless else {"header": "true"}
    return spark.catalog.createTable(name, path=path, source="csv", schema=schema, **options)


def store_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store ``df`` as a Parquet catalog table at ``path``, replacing its previous contents."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def query_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Name ``df`` as a temporary view and run ``sql`` over it; views can be stacked."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder; patterns do not."""
    jvm = spark.sparkContext._jvm
    if any(c in path for c in "*?[{"):
        return False
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    hadoop_path, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern."""
    hadoop_path, fs = _hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files under ``path``, 0 if there is none."""
    hadoop_path, fs = _hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this run."""
    hadoop_path, fs = _hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def publish_table(spark: SparkSession, df: DataFrame, name: str, base: str, version: str | None = None) -> DataFrame:
    """Replace the contents of catalog table ``name`` atomically with ``df``.

    ``df`` is written into ``base/version``, then the table is pointed at it in one catalog
    operation, so readers see the old or the new contents, never a mix. Without a ``version`` every
    call writes a new one. A caller that can name its input's version, such as a table snapshot, may
    pass it: a version that is already complete is not written again. Older versions stay for readers
    that still use them; delete their folders by the age your readers need.
    """
    target = f"{base.rstrip('/')}/{version or uuid.uuid4().hex}"
    if not path_exists(spark, f"{target}/_SUCCESS"):
        df.write.mode("overwrite").parquet(target)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{target}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=target, source="parquet")
    return spark.table(name)
