"""Where jobs keep what they write: outputs, catalog tables and checkpoints.

Everything goes under one shared root. ``trackstats.output.dir`` names it when set; otherwise it is
a ``trackstats`` folder inside ``spark.checkpoint.dir``, the shared folder a cluster names for
reliable checkpoints. Only a local session with neither setting gets a fresh temporary folder.
"""

import hashlib
import posixpath
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "trackstats.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set for ``DataFrame.checkpoint`` before it is returned."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="trackstats-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder of job outputs."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not _is_local(spark):
            raise RuntimeError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="trackstats-")
        spark.conf.set(OUTPUT_DIR_CONF, base)
        return base
    return posixpath.join(base, "trackstats")


def dataset_tag(data_dir: str) -> str:
    """A folder name for one input folder, so jobs over different inputs never share outputs."""
    name = posixpath.basename(data_dir.rstrip("/")) or "data"
    digest = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:10]
    return f"{name}-{digest}"


def job_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder of a job step for the tables in ``data_dir``."""
    return posixpath.join(output_root(spark), dataset_tag(data_dir), *parts)


def table_name(data_dir: str, name: str) -> str:
    """Catalog table name of a job step for the tables in ``data_dir``."""
    digest = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:10]
    return f"trackstats_{name}_{digest}"
