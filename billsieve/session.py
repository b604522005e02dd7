"""Session-level helpers: parallelism of small scans, working folders, broadcast checks."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Session setting: into how many partitions captured pages are dealt before they are parsed.
PARSE_PARTITIONS = "spark.billsieve.parsePartitions"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` where the session sets ``PARSE_PARTITIONS``; else leave it alone.

    Parsing HTML is CPU-bound.  A large scan has many splits and needs no
    shuffle, so the setting is unset by default; set it where a few small files
    would parse on a handful of cores.
    """
    n = None if df.isStreaming else df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(n), *keys) if n else df


def work_dir(spark: SparkSession) -> str:
    """The shared working folder: the session's ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stores and checkpoints under it, so the
    folder must be visible to every executor.  It is never chosen here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path


def sync_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the session's ``spark.checkpoint.dir`` when only the setting is given.

    The setting can be made on a running session, after the context read its
    configuration; the folder is the session's own, never one chosen here.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the working folder, for one run's outputs."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system the path names."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


# Session settings the jobs are tuned for.  The page and card expressions are
# wide; splitting generated code into small methods keeps every method under
# the JVM's size limit for just-in-time compilation (larger methods would run
# interpreted).  Adaptive execution re-plans shuffles at run time.
RECOMMENDED_CONF = {
    "spark.sql.codegen.methodSplitThreshold": "256",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``RECOMMENDED_CONF`` to a session (an explicit, opt-in call)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark
