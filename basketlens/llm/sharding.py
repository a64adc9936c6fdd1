"""Splitting a corpus into shards of bounded size by extendible hashing.

A row's hash is read bit by bit. All rows start in one bucket; only a bucket
over the byte limit is split on another bit, until every shard fits. The
directory is worked out on byte counts per hash prefix, never on the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.llm.worktables import saved
from basketlens.sources.tables import bounded_broadcast

_BITS = 63
#: Bits that each look at the counts goes beyond the bits expected.
_AHEAD = 6


def _leaves(cells: DataFrame, bits: int, known: int, max_bytes: int) -> DataFrame:
    """Per cell (prefix of ``bits`` bits) the depth and bytes of its bucket: the
    shortest prefix, longer than ``known``, that fits. ``open``: none does."""
    depths = cells.withColumn("depth", F.explode(F.sequence(F.lit(known), F.lit(bits))))
    depths = depths.withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)"))
    sums = depths.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"))
    fit = (F.col("shard_bytes") <= max_bytes) | (F.col("depth") == bits)
    return (depths.join(sums, ["depth", "prefix"]).where(fit).groupBy("cell", "rows", "one_key")
            .agg(F.min(F.struct("depth", "shard_bytes")).alias("leaf")).select("cell", "rows", "one_key", "leaf.*")
            .withColumn("over", F.col("shard_bytes") > max_bytes))


def assign_shards(docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text",
                  size: Column | None = None) -> DataFrame:
    """``docs`` with ``shard`` (the bits of its hash prefix, after ``s``),
    ``depth`` (their number) and ``shard_bytes``.

    ``size`` is a row's bytes, by default those of its text; NULL counts as 0.
    A row larger than ``max_bytes`` has a shard to itself. Rows that are equal in
    id and text can't be told apart by any bit: where they exceed the limit, they
    are dealt to numbered shards of one prefix. Existing columns of these names
    are replaced. An empty table gives an empty result.
    """
    names = {"_hash": F.shiftrightunsigned(F.xxhash64(id_col, text_col), 1),
             "_bytes": F.coalesce(size if size is not None else F.octet_length(text_col), F.lit(0)).cast("long")}
    docs = docs.drop("shard", "depth", "shard_bytes")
    rows = saved(docs.select(names["_hash"].alias("hash"), names["_bytes"].alias("bytes")), "shard-rows")
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    bits, known, inside = math.ceil(math.log2(max(1.0, total / max_bytes))) + _AHEAD, 0, rows
    keyed, found, chained = docs.withColumns(names), [], False
    while True:
        cells = (inside.groupBy(F.shiftright("hash", _BITS - bits).alias("cell"))
                 .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"),
                      (F.min("hash") == F.max("hash")).alias("one_key")))
        leaves = saved(_leaves(cells, bits, known, max_bytes), "shard-cells")
        settled = leaves.where("not over or one_key")
        chained = chained or not settled.where("over and rows > 1").isEmpty()
        found.append((bits, settled.select(F.col("cell").alias("_cell"), F.struct(
            "depth", "shard_bytes", (F.col("over") & (F.col("rows") > 1)).alias("chained")).alias(f"_leaf{len(found)}"))))
        crowded = leaves.where("over and not one_key").select("cell")
        if crowded.isEmpty():
            break
        inside = inside.join(bounded_broadcast(crowded), F.shiftright("hash", _BITS - bits) == crowded.cell, "left_semi")
        bits, known = min(_BITS, bits + 2 * _AHEAD), bits + 1
    for at, cells in found:
        keyed = (keyed.withColumn("_cell", F.shiftright("_hash", _BITS - at))
                 .join(bounded_broadcast(cells), "_cell", "left").drop("_cell"))
    leaf = F.coalesce(*[f"_leaf{i}" for i in range(len(found))])
    keyed = keyed.withColumn("_leaf", leaf).drop(*[f"_leaf{i}" for i in range(len(found))])
    prefix = F.concat(F.lit("s"), F.expr(f"right(lpad(bin(_hash), {_BITS}, '0'), {_BITS})").substr(F.lit(1), F.col("_leaf.depth")))
    out = keyed.withColumns({"shard": prefix, "depth": F.col("_leaf.depth"), "shard_bytes": F.col("_leaf.shard_bytes")})
    if chained:
        each = F.greatest(F.lit(1), F.expr(f"{max_bytes} div greatest(1, _bytes)"))
        number = F.floor((F.row_number().over(Window.partitionBy("_hash").orderBy("_bytes")) - 1) / each)
        chain = out.where("_leaf.chained").withColumn("_number", number)
        chain = chain.withColumns({"shard": F.concat_ws("-", "shard", "_number"),
                                   "shard_bytes": F.sum("_bytes").over(Window.partitionBy("_hash", "_number"))})
        out = out.where("not _leaf.chained").unionByName(chain.drop("_number"))
    return out.drop("_hash", "_bytes", "_leaf")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one folder ``shard=...`` with one Parquet file."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
