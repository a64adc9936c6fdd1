"""Merge-on-read tables for streaming upserts on plain Parquet.

Each micro-batch appends the changed rows under ``_batch=<batch id>``,
replacing only that partition, which makes the write idempotent when a batch
is replayed after a failure. Readers keep, per key, the row of the highest
batch.

Every ``COMPACT_EVERY`` batches the resolved table is written as a snapshot
beside it (``<path>_snapshots/_batch=<id>``); readers start from the newest
snapshot and read only the batch partitions after it, so read cost follows
the table size plus recent changes, not the number of batches run. Older
partitions are left in place for the storage's retention policy to expire.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COL = "_batch"
COMPACT_EVERY = 50
#: Rows that one task sorts at most, about, to find the latest of each key.
TASK_ROWS = 500_000


def write_changes(df: DataFrame, batch_id: int, path: str) -> None:
    """Store the changed rows of one micro-batch, replacing that batch's partition."""
    (df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL).parquet(path))


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path``. Any other fault of the read is
    raised: taking it for a missing table would reset running totals."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def snapshot_path(path: str) -> str:
    return path.rstrip("/") + "_snapshots"


def _latest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    snaps = snapshot_path(path)
    if not has_data(spark, snaps):
        return None
    stored = spark.read.parquet(snaps)
    if before is not None:
        stored = stored.where(F.col(BATCH_COL) < before)
    return stored.agg(F.max(BATCH_COL)).first()[0]


def read_stored(spark: SparkSession, path: str, schema=None, before: int | None = None) -> DataFrame:
    """Batch partitions after the newest snapshot, plus that snapshot
    (only batches before ``before`` when it is given)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    stored = reader.parquet(path)
    if before is not None:
        stored = stored.where(F.col(BATCH_COL) < before)
    snap = _latest_snapshot(spark, path, before)
    if snap is None:
        return stored
    base = spark.read.parquet(snapshot_path(path)).where(F.col(BATCH_COL) == snap)
    return base.unionByName(stored.where(F.col(BATCH_COL) > snap), allowMissingColumns=True)


def _dealt(stored: DataFrame, keys: list[str]) -> DataFrame:
    """``stored`` with all rows of a key in one partition. Larger tables get more partitions, so
    that a task's memory doesn't grow with them. Small ones stay as they are: there, tasks combine
    a key's rows before the shuffle."""
    rows = stored.count()
    if rows <= TASK_ROWS:
        return stored
    fewest = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored.repartition(max(fewest, math.ceil(rows / TASK_ROWS)), *keys)


def read_current(spark: SparkSession, path: str, keys: list[str], schema=None,
                 before: int | None = None) -> DataFrame:
    """Latest row per key over all stored batches (NULL keys compare equal),
    or over the batches before ``before`` (the state a replayed batch starts from).

    ``max_by`` keeps the aggregation partial per task, so in a small table a key
    updated in many batches is combined map-side before the shuffle.
    """
    stored = _dealt(read_stored(spark, path, schema, before), keys)
    values = [c for c in stored.columns if c not in keys and c != BATCH_COL]
    latest = stored.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def upsert_batch(df: DataFrame, batch_id: int, path: str, keys: list[str],
                 every: int = COMPACT_EVERY) -> None:
    """``write_changes``, then a snapshot every ``every`` batches."""
    write_changes(df, batch_id, path)
    if batch_id > 0 and batch_id % every == 0:
        current = read_current(df.sparkSession, path, keys)
        write_changes(current, batch_id, snapshot_path(path))


def replace_table(df: DataFrame, path: str) -> None:
    """Write a derived table in full (used for small reports recomputed per batch)."""
    df.write.mode("overwrite").parquet(path)


# --- Keyed row sets -------------------------------------------------------------
# Some tables replace a whole set of rows per key (a visit with one row per
# matching campaign). Each batch writes, per touched key, its new rows plus a
# tombstone; the reader keeps the rows of the key's latest batch, so a key
# whose new set is empty disappears.

TOMBSTONE_COL = "_tombstone"


def write_row_sets(rows: DataFrame, touched_keys: DataFrame, keys: list[str], batch_id: int,
                   path: str, every: int = COMPACT_EVERY) -> None:
    """Replace the row sets of ``touched_keys`` (columns ``keys``) with ``rows``;
    every ``every`` batches the current rows are written as a snapshot."""
    tombs = touched_keys.select(*keys).distinct()
    for field in rows.schema.fields:
        if field.name not in keys:
            tombs = tombs.withColumn(field.name, F.lit(None).cast(field.dataType))
    out = (rows.withColumn(TOMBSTONE_COL, F.lit(False))
           .unionByName(tombs.select(*rows.columns).withColumn(TOMBSTONE_COL, F.lit(True))))
    write_marked_rows(out, keys, batch_id, path, every)


def write_marked_rows(rows: DataFrame, keys: list[str], batch_id: int, path: str, every: int = COMPACT_EVERY) -> None:
    """``write_row_sets`` for rows that hold the tombstones already: each touched key has
    its new rows, or else at least one row with ``TOMBSTONE_COL`` set."""
    write_changes(rows, batch_id, path)
    if batch_id > 0 and batch_id % every == 0:
        current = read_row_sets(rows.sparkSession, path, keys)
        write_changes(current.withColumn(TOMBSTONE_COL, F.lit(False)), batch_id, snapshot_path(path))


def read_row_sets(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Rows of each key's latest batch (NULL key values compare equal)."""
    stored = _dealt(read_stored(spark, path), keys)
    latest = F.max(BATCH_COL).over(Window.partitionBy(*keys))
    return (stored.withColumn("_latest", latest)
            .where((F.col(BATCH_COL) == F.col("_latest")) & ~F.col(TOMBSTONE_COL))
            .drop("_latest", BATCH_COL, TOMBSTONE_COL))
