"""Removing boilerplate lines that many sites share.

A line is boilerplate by its spread: the number of distinct sites it stands
on, however often each repeats it. HyperLogLog sketches per line estimate the
spread of all lines in one aggregation; only for lines whose estimate is too close
to the threshold are the sites counted exactly.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.worktables import saved
from basketlens.sources.tables import bounded_broadcast

#: log2 of a sketch's registers; its relative error is 1.04 / sqrt(registers).
SKETCH_BITS = 10


def _kept_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def cut(text: str | None, gone: list[int] | None) -> str | None:
        if not gone:
            return text
        gone = set(gone)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pa.array([cut(t, g) for t, g in zip(texts.to_pylist(), removed.to_pylist())], pa.string())


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line, first): the lines on at least ``min_sites`` distinct sites, and
    the row and position that keeps each. ``lines``: line, site, row, pos."""
    margin = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)
    spread = saved(lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"),
                                             F.min(F.struct("row", "pos")).alias("first"))
                   .withColumn("sites", F.hll_sketch_estimate("sketch"))
                   .where(F.col("sites") >= min_sites * (1 - margin) - 1).drop("sketch"), "line-spread")
    near = F.abs(F.col("sites") - min_sites) <= min_sites * margin + 1
    close = spread.where(near).select("line")
    exact = (lines.join(bounded_broadcast(close), "line", "left_semi").groupBy("line", "site").agg(F.lit(1).alias("one"))
             .groupBy("line").agg(F.count("site").alias("exact")).where(F.col("exact") >= min_sites))
    return (spread.where(~near & (F.col("sites") > min_sites)).select("line", "first")
            .union(spread.join(exact, "line").select("line", "first")))


def remove_boilerplate(docs: DataFrame, min_sites: int = 5, id_col: str = "doc_id", site_col: str = "source",
                       text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that stand on at least ``min_sites`` sites,
    but for one place each, with ``n_lines`` and ``n_removed`` (lines of the
    text, and those removed from it).

    Lines are compared without surrounding spaces and in lower case; blank ones
    always stay. The row that comes first by a hash of id and text keeps the line,
    so no passage vanishes from the corpus. Rows equal in id and text are treated alike. A NULL
    site counts as no site. NULL texts stay NULL, with 0 lines. Existing columns
    ``n_lines`` and ``n_removed`` are replaced.
    """
    row = F.xxhash64(id_col, text_col)
    parts = docs.select(row.alias("row"), F.col(site_col).cast("string").alias("site"),
                        F.posexplode(F.split(text_col, "\n")).alias("pos", "text"))
    lines = parts.select("row", "pos", "site", F.xxhash64(F.lower(F.trim("text"))).alias("line")).where(F.trim("text") != "")
    found = saved(boilerplate_lines(lines, min_sites), "boilerplate")
    removed = (lines.join(bounded_broadcast(found), "line").where(F.struct("row", "pos") != F.col("first"))
               .groupBy(F.col("row").alias("_row")).agg(F.collect_set("pos").alias("_removed")))
    cut = F.arrow_udf(_kept_lines, "string")
    return (docs.withColumn("_row", row).join(removed.hint("merge"), "_row", "left")
            .withColumns({"n_lines": F.when(F.col(text_col).isNull(), 0).otherwise(F.size(F.split(text_col, "\n"))).cast("long"),
                          "n_removed": F.coalesce(F.size("_removed"), F.lit(0)).cast("long"),
                          text_col: cut(F.col(text_col), F.col("_removed"))})
            .drop("_row", "_removed"))
