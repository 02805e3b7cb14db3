"""Spark session settings and the shared scratch folder.

Jobs never pick a machine-local temporary folder: checkpoints and written
intermediate tables go under ``spark.checkpoint.dir`` as the cluster names it.
Only when it is unset (a laptop or a test) does :func:`scratch_dir` choose one.
"""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming de-duplication keeps every content hash ever taken; RocksDB holds
    # that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "filegrain",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with UTC time, adaptive execution and no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Where it is unset, a session on this machine gets a temporary folder. On a
    cluster that would put each executor's part on its own disk, so there an
    unset ``spark.checkpoint.dir`` is an error."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="filegrain-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


_written: list[str] = []


def _remove_written() -> None:
    """Delete the intermediate tables of this run, unless Spark has ended before."""
    spark = SparkSession.getActiveSession()
    while spark is not None and _written:
        path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared checkpoint root, deleted when this process ends."""
    if not _written:
        atexit.register(_remove_written)
    path = os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
    _written.append(path)
    return path


def write_scratch(df, path: str) -> None:
    """Write ``df`` as Parquet that later steps read back.

    File tables are mostly paths that share long prefixes, which zstd stores in far less room than Spark's default codec."""
    df.write.parquet(path, compression="zstd")


def materialize(df, purpose: str = "stage"):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage of multi-step plans so that later steps, and task retries
    after a lost executor, read the written rows instead of recomputing them.
    The plan runs once (an RDD checkpoint would run it twice), and later reads
    get Parquet column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    write_scratch(df, path)
    return spark.read.parquet(path)
