"""Compressing vectors to short codes.

A vector is cut into parts, and each part is replaced by the index of the nearest
entry in a codebook of its own. The codebooks are learned from all vectors: in each
round every part is assigned to its nearest entry, which then moves to their mean.

Blocks of vectors are stored once with a metric tree per part. A round reads the
trees and adds up cached sums where an entry owns a whole ball. Only sums and counts
per entry leave a task, so the driver never holds more than the codebooks.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm.metric_tree import build_tree, share_out
from basketlens.llm.vectors import doubles, finite_vectors, whole_numbers
from basketlens.llm.worktables import saved

#: Vectors that are stored with one set of trees.
BLOCK = 8192


def _blocks(n_parts: int, scale: int):
    """Rows of (row, vector) to blocks of (rows, trees)."""

    def block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        points = whole_numbers(table["vector"].chunk(0), scale)
        trees = pickle.dumps([build_tree(part) for part in np.split(points, n_parts, axis=1)])
        rows = pa.ListArray.from_arrays(pa.array([0, len(points)], pa.int32()), table["row"].chunk(0))
        return pa.record_batch([rows, pa.array([trees], pa.binary())], ["rows", "trees"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for part in (batch.slice(i, BLOCK // 4) for i in range(0, batch.num_rows, BLOCK // 4)):
                held.append(part)
                n += part.num_rows
                if n >= BLOCK:
                    yield block(held)
                    held, n = [], 0
        if n:
            yield block(held)

    return run


def _sums(codebooks: np.ndarray):
    """Per part, entry and position the sum of a task's points, and their number after the last position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, n_entries, width = codebooks.shape
        total = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            for trees in batch.column("trees"):
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    for ball, owner in share_out(tree, codebooks[part]):
                        if isinstance(owner, int):
                            total[part, owner, :-1] += tree.sums[ball].astype(np.int64)
                            total[part, owner, -1] += tree.last[ball] - tree.first[ball]
                        else:
                            np.add.at(total[part, :, :-1], owner, tree.inside(ball).astype(np.int64))
                            np.add.at(total[part, :, -1], owner, 1)
        part, entry, place = np.nonzero(total)
        yield pa.record_batch([part, entry, place, total[part, entry, place]], ["part", "entry", "place", "total"])

    return run


def _codes(codebooks: np.ndarray):
    def coded(trees: bytes) -> pa.Array:
        codes, errors = [], 0
        for part, tree in enumerate(pickle.loads(trees)):
            owners = np.empty(len(tree.order), np.int64)
            for ball, owner in share_out(tree, codebooks[part]):
                owners[tree.first[ball]:tree.last[ball]] = owner
            error = ((tree.points - codebooks[part][owners]) ** 2).sum(axis=1)
            back = np.argsort(tree.order)
            codes.append(owners[back].astype(np.uint8))
            errors = errors + error[back]
        digits = np.column_stack(codes).tobytes().hex()
        width = 2 * len(codes)
        return pa.StructArray.from_arrays([pa.array([digits[i:i + width] for i in range(0, len(digits), width)]),
                                           pa.array(errors.astype(np.int64))], ["code", "error"])

    def run(blocks: pa.Array) -> pa.Array:
        found = [coded(trees.as_py()) for trees in blocks]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.concat_arrays(found))

    return F.arrow_udf(run, "array<struct<code: string, error: bigint>>")


def compress_vectors(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The rows with their codes, and the codebooks (part, entry, position).

    The rows come back as (row, code, error): ``row`` is a struct of all columns but
    the vector, ``code`` has two hex digits per part, and ``error`` is the squared
    distance between the vector and what its code stands for. A vector's components are
    taken times ``scale`` and rounded down, and so are the means of the entries, which
    makes the result independent of how the rows are dealt. At first, a codebook is
    that part of the ``entries`` (at most 256) vectors with the smallest ids. Ties go to the
    smaller index, and an entry without any part stays as it is.

    Vectors that are NULL, empty, of another length than most, or hold NULL or non-finite
    components have no row in the result, and neither do any if ``parts`` don't
    divide the usual length. Repeated rows count as often as they occur. A NULL id comes first.
    """
    spark = rows.sparkSession
    usable, length = finite_vectors(rows, vector_col)
    if length % parts:
        usable, length = usable.limit(0), 0
    others = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != vector_col]).alias("row")
    table = usable.select(others, doubles(vector_col).alias("vector"))
    first = (table.orderBy(F.col(f"row.`{id_col}`"), "vector").limit(entries).select("vector")).toArrow()
    start = whole_numbers(pa.concat_arrays(first["vector"].chunks), scale) if first.num_rows else np.empty((0, length))
    codebooks = np.stack(np.split(start, parts, axis=1)) if length else np.empty((parts, 0, 0))
    schema = T.StructType([T.StructField("rows", T.ArrayType(table.schema["row"].dataType)), T.StructField("trees", T.BinaryType())])
    blocks = saved(table.mapInArrow(_blocks(parts, scale), schema), "vector-trees")
    for _ in range(rounds if first.num_rows else 0):
        moved = (blocks.select("trees").mapInArrow(_sums(codebooks), "part long, entry long, place long, total long")
                 .groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).toArrow())
        total = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        total[tuple(moved[x].to_numpy() for x in ("part", "entry", "place"))] = moved["total"].to_numpy()
        sums, counts = total[..., :-1], total[..., -1:]
        codebooks = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks).astype(float)
    coded = blocks.select(F.inline(F.arrays_zip("rows", _codes(codebooks)("trees").alias("coded"))))
    return coded.select(F.col("rows").alias("row"), "coded.code", "coded.error"), codebooks.astype(np.int64)
