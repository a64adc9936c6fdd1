"""Spark session settings suited to the analytics in this package."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and
# coalesces shuffle partitions at runtime, and splits skewed join partitions
# (the web data has a kiosk cookie holding a large share of all events).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (redelivery keys, per-visit summaries) grows with the
    # data; RocksDB keeps it on local disk instead of the executor heap, and
    # changelog checkpointing uploads only the changes of each batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "basketlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    On a cluster leave ``master`` unset so spark-submit decides it, and size
    ``shuffle_partitions`` so that one shuffle partition stays around
    128-256 MB at the data size being processed.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster configures it.

    Reads ``spark.checkpoint.dir`` from the session (or the checkpoint folder
    already set on the SparkContext). When neither is set, a session whose
    executors share this process gets a new temporary folder; on a cluster this
    raises: lineage cuts and stream progress must live on storage every
    executor can reach, so the caller has to name it.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        value = tempfile.mkdtemp(prefix="basketlens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)")
    return value


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root
