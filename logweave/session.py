"""Session settings the library relies on, and where it may write work files.

Every job calls :func:`prepare` before it builds expressions.  The only
setting it changes is the one that makes JSON parsing keep the *last* value
of a repeated key, which the log format requires; everything else (shuffle
partitions, AQE, memory) is left to whoever owns the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Required for log records: when a key repeats in one JSON line, its last value wins.
REQUIRED_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the parsers need and return the session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Streaming state, lineage cuts and materialised intermediate tables go
    below it, so that a lost executor never loses them.  When the session
    names none and Spark runs in local mode (one machine, so a local folder
    is as shared as it gets), a fresh temporary folder is used; on a cluster
    this raises instead, because a machine-local folder would lose state
    with its executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir() or conf_dir
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logweave-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder name below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "logweave", *parts, uuid.uuid4().hex])


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that ``path`` names, and the path as an object of its kind."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever file system it names.  Storage errors are raised, not taken for absence."""
    files, where = file_system(spark, path)
    return files.exists(where)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and return the result.

    Used by iterative jobs so that each iteration's plan stays short and a
    lost executor recomputes from the last checkpoint, not from the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared work folder and read again, for rows that several steps use."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
