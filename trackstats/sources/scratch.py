"""Tables a job writes for its own use while it runs, under the session's checkpoint folder.

Writing an intermediate result and reading it back cuts lineage like a reliable checkpoint, and
survives lost executors, but unlike checkpoint files these tables are deleted by the job as soon
as it no longer needs them. Only folders created by the same run are ever deleted.
"""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from trackstats.session import checkpoint_dir


class RunTables:
    """Tables of one run, kept under a folder created for the run."""

    def __init__(self, spark: SparkSession, purpose: str = "run") -> None:
        self.spark = spark
        self.root = posixpath.join(checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")
        self.count = 0

    def write(self, df: DataFrame, name: str, codec: str | None = None) -> tuple[DataFrame, str]:
        """Write ``df`` as a new table of this run; returns it read back and its folder.

        ``codec`` names a Parquet compression other than the session's, such as zstd for long texts.
        """
        self.count += 1
        path = posixpath.join(self.root, f"{name}-{self.count:05d}")
        df.write.parquet(path, compression=codec)
        return self.spark.read.parquet(path), path

    def remove(self, path: str) -> None:
        """Delete a table this run wrote."""
        if not path.startswith(self.root + "/"):
            raise ValueError(f"{path} was not written by this run")
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)

    def close(self) -> None:
        """Delete the run's folder and every table left in it."""
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hadoop_path):
            fs.delete(hadoop_path, True)
