"""Spark session settings for the jobs, and the shared folder for durable intermediate data.

Jobs never create their own session on a cluster; they take the caller's ``SparkSession``.
``local_session`` is for command-line runs and tests on one machine.

Durable intermediates (checkpoints that cut lineage, stream state, written stage outputs)
live under the folder the cluster names in ``spark.checkpoint.dir``. The jobs read that
setting from the session and never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries, adaptive execution with skew handling.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  app_name: str = "feedlens") -> SparkSession:
    """A ``local[cores]`` session with the job settings and the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_dir_or_none(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir_or_none(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when the session names none."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither
    is set, a session on one machine uses a ``feedlens_checkpoints`` folder under its warehouse
    folder; on a cluster that is an error, since executors may not share the warehouse.
    """
    found = shared_dir_or_none(spark)
    if not found:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse or not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "No shared folder: set spark.checkpoint.dir to a folder every executor can reach."
            )
        found = f"{warehouse.rstrip('/')}/feedlens_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder for one run's outputs."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` reliably in the shared checkpoint folder and return the reloaded frame.

    Used where a result is read more than once and must not change between reads: a
    quantile and the comparisons against it have to see the same floating-point means.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish(spark: SparkSession, made: str, path: str, aside: str) -> None:
    """Put the folder ``made`` in the place of ``path``, moving what is there to ``aside``."""
    source, fs = _filesystem(spark, made)
    target, _ = _filesystem(spark, path)
    if fs.exists(target) and not fs.rename(target, _filesystem(spark, aside)[0]):
        raise OSError(f"could not move {path} aside")
    if not fs.rename(source, target):
        raise OSError(f"could not move {made} to {path}")


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and modification times of files."""
    digest = hashlib.sha256()
    for path in sorted(paths):
        status = (found := _filesystem(spark, path))[1].getFileStatus(found[0])
        digest.update(f"{path} {status.getLen()} {status.getModificationTime()}\n".encode())
    return digest.hexdigest()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    hadoop_path, fs = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern, sorted; empty when nothing matches."""
    hadoop_path, fs = _filesystem(spark, pattern)
    found = fs.globStatus(hadoop_path)
    return sorted(str(status.getPath().toString()) for status in (found or []))
