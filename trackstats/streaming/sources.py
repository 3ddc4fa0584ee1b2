"""Streaming reads of catalogue tables: a folder of Parquet files, one table name per file glob."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackstats.sources.files import is_folder


def read_table_stream(
    spark: SparkSession, folder: str, file_glob: str, schema: StructType, bytes_per_batch: int = 1 << 30
) -> DataFrame:
    """Stream the Parquet files of ``folder`` that match ``file_glob``, declared schema, oldest first.

    A table stored as a folder of that name is streamed from that folder. Batches are bounded by the
    size of their files.
    """
    table = posixpath.join(folder, file_glob)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", file_glob).parquet(folder)
