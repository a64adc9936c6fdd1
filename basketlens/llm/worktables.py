"""Intermediate results that several later steps read."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import checkpoint_root, ensure_checkpoint_dir
from basketlens.streaming.upsert import has_data


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    The table outlives lost executors and is read column by column. It stays in
    that folder, as checkpoints do, until the folder's retention removes it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def finished_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``. It is built and written unless an earlier call finished that."""
    if not has_data(spark, f"{path}-finished"):
        build().write.mode("overwrite").parquet(path)  # a stopped call may have left a part of it
        spark.range(1).write.parquet(f"{path}-finished")
    return spark.read.parquet(path)


def connected(links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, label): every node of the links (a, b) with the smallest node
    that it reaches. Labels spread over links and then jump to their label's
    label, so chains converge in about log2(length) rounds."""
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")).checkpoint()
    for _ in range(max_rounds):
        near = (both.join(labels, both.b == labels.node)
                .groupBy(F.col("a").alias("near_node")).agg(F.min("label").alias("near_label")))
        spread = (labels.join(near, labels.node == near.near_node)
                  .select("node", F.col("label").alias("old"), F.least("label", "near_label").alias("label")))
        far = labels.select(F.col("node").alias("far_node"), F.col("label").alias("far_label"))
        moved = (spread.join(far, spread.label == far.far_node)
                 .select("node", "old", F.least("label", "far_label").alias("label")).checkpoint())
        labels = moved.select("node", "label")
        if moved.where("label < old").isEmpty():
            return labels
    raise RuntimeError(f"component labels still changing after {max_rounds} rounds")
