"""Session settings every job relies on."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    All dates in the gallery data are UTC calendar dates, and window bounds are
    rendered without a zone, so every job computes in UTC whatever the cluster
    default is.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    It is read from ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``). On a cluster that names none, jobs that
    need scratch space fail loudly rather than fall back to a machine-local
    folder that other executors cannot see. A ``local[...]`` session runs on one
    machine, so there a fresh temporary folder is made and registered.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="atelier-")
        sc.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; configure a shared folder (HDFS, S3, ...) "
        "for checkpoints and job outputs"
    )


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return os.path.join(shared_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def run_together(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run independent steps of a job at the same time, and wait for all; the first error is raised.

    They keep the caller's job group, so stopping a stream also stops what they run.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def cluster_settings(shuffle_partitions: int = 2000) -> dict[str, str]:
    """Session settings the jobs are designed around on a large cluster.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and turns joins into broadcasts only when the measured size is
    small. The stream keeps its window state in RocksDB, off the JVM heap, with
    changelog checkpoints. ``shuffle_partitions`` also fixes the number of state
    partitions of a stream, so choose it before the stream's first checkpoint.
    """
    return {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
