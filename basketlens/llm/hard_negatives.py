"""Hard negatives for contrastive training.

For each anchor and each of its nearest rows of the same label, the negatives are
the nearest rows of other labels that score no better than that positive, and at
least ``lowest`` percent as well.

Every row is scored against every anchor, a block of rows at a time. A block
passes on only what it can add to a result, so an anchor gets a few rows from each
block. These rows are shuffled by anchor and sorted by descending score. One pass over
an anchor's rows then opens a window at each positive and fills all open windows
with the negatives that follow, holding no more than the windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.llm.vectors import doubles, finite_vectors, whole_numbers
from basketlens.llm.worktables import saved

#: Bytes of anchor vectors that are sent to all tasks at once. More anchors take more passes.
ANCHOR_BYTES = 32 << 20
#: Anchors that are scored together.
_TOGETHER = 256
#: More than any score is from any other.
_SPAN = 1 << 52
#: Stands for the score of a positive that an anchor doesn't have.
_NONE = 1 - _SPAN // 2
_SCORED = "anchor long, score long, negative boolean, id long"


def _without_repeats(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Positions of the distinct rows, by ascending id."""
    order = np.lexsort((*vectors.T[::-1], labels, ids))
    ids, labels, vectors = ids[order], labels[order], vectors[order]
    new = (ids[1:] != ids[:-1]) | (labels[1:] != labels[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1)
    return order[np.concatenate(([True], new))]


def _best(rows: np.ndarray, cols: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Positions of each row's ``n`` best columns, ties to the smaller column."""
    order = np.lexsort((cols, -scores, rows))
    sorted_rows = rows[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_rows, sorted_rows)
    return order[rank < n]


def _first_below(rows: np.ndarray, cols: np.ndarray, scores: np.ndarray, tops: np.ndarray, n: int) -> np.ndarray:
    """Positions of each row's ``n`` best columns at or below each of its tops."""
    order = np.lexsort((cols, -scores, rows))
    place = lambda row, score: row * _SPAN + _SPAN // 2 - score
    owners = np.repeat(np.arange(len(tops)), tops.shape[1])
    start = np.searchsorted(place(rows, scores)[order], place(owners, tops.ravel()))
    taken, owners = (start[:, None] + np.arange(n)).ravel(), np.repeat(owners, n)
    inside = taken < len(order)
    taken = order[taken[inside]]
    return np.unique(taken[rows[taken] == owners[inside]])


def _scored(anchors: dict[str, np.ndarray], scale: int, choose):
    """Rows to the scored pairs that ``choose`` picks from each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels = (batch.column(x).to_numpy() for x in ("id", "label"))
            vectors = whole_numbers(batch.column("vector"), scale)
            kept = _without_repeats(ids, labels, vectors)
            ids, labels, vectors = ids[kept], labels[kept], vectors[kept]
            for at in range(0, len(anchors["id"]), _TOGETHER):
                part = {name: x[at:at + _TOGETHER] for name, x in anchors.items()}
                scores = part["vector"] @ vectors.T
                rows, cols = choose(part, scores, part["label"][:, None] == labels, part["id"][:, None] == ids)
                yield pa.record_batch([part["id"][rows], scores[rows, cols].astype(np.int64), part["label"][rows] != labels[cols], ids[cols]],
                                      ["anchor", "score", "negative", "id"])

    return run


def _positives(n: int):
    def choose(anchors, scores, same_label, same_row):
        scores = np.where(same_label & ~same_row, scores, _NONE)
        last = np.partition(scores, -n, axis=1)[:, -n:-n + 1 or None] if scores.shape[1] > n else _NONE
        rows, cols = np.nonzero((scores >= last) & (scores > _NONE))
        best = _best(rows, cols, scores[rows, cols], n)
        return rows[best], cols[best]

    return choose


def _negatives(n: int, lowest: int):
    """Anchors come with the scores of their positives, descending."""

    def choose(anchors, scores, same_label, same_row):
        tops = anchors["tops"]
        least = np.where(tops == _NONE, _SPAN, tops).min(axis=1)[:, None]
        rows, cols = np.nonzero((100 * scores >= lowest * least) & (scores <= tops[:, :1]) & ~same_label & ~same_row)
        best = _first_below(rows, cols, scores[rows, cols].astype(np.int64), tops, n)
        return rows[best], cols[best]

    return choose


def _windows(n_positives: int, n_negatives: int, lowest: int):
    """Rows sorted by anchor, descending score, positives first, and id, to the negatives of each positive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, windows = (None,) * 4, []
        for batch in batches:
            out = []
            for row in zip(*(batch.column(x).to_pylist() for x in ("anchor", "score", "negative", "id"))):
                anchor, score, negative, name = row
                if row == last:  # a repeated row from another block
                    continue
                if anchor != last[0]:
                    windows = []
                last = row
                if not negative:
                    windows += [[name, score, 0]] if len(windows) < n_positives else []
                    continue
                for window in windows:
                    if window[2] < n_negatives and lowest * window[1] <= 100 * score <= 100 * window[1]:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], name, window[1], score))
            yield pa.record_batch([pa.array([x[i] for x in out], pa.int32() if i == 2 else pa.int64()) for i in range(6)],
                                  ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return run


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest: int = 80,
                        scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    A score is the inner product of the vectors' components, each times ``scale`` and
    rounded down. Higher scores come first, ties by smaller id. An anchor's positives
    are its first ``positives`` other rows of the same label; each positive gets its first
    ``negatives`` rows of other labels that score at most as high, and at least ``lowest``
    percent as high. All, if there are fewer.

    Rows without an id or label, and vectors that are NULL, empty, of another length than
    most or hold NULL or non-finite components take no part. Equal rows count
    once. Of different anchors under one id the smallest by label and vector is taken. Other columns are ignored.
    """
    spark = rows.sparkSession
    named = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), doubles(vector_col).alias("vector"),
                        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where("id is not null and label is not null")
    usable, length = finite_vectors(named, "vector")
    anchors = usable.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    n_groups = max(1, math.ceil(anchors.count() * length * 8 / ANCHOR_BYTES))
    candidates = usable.select("id", "label", "vector")
    near_first = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    found = []
    for group in range(n_groups):
        table = anchors.where(F.pmod(F.xxhash64("id"), F.lit(n_groups)) == group).toArrow().combine_chunks()
        ids = table["id"].to_numpy()
        own = {"id": ids, "label": table["label"].to_numpy(),
               "vector": whole_numbers(pa.concat_arrays(table["vector"].chunks), scale) if len(ids) else np.empty((0, length))}
        near = saved(candidates.mapInArrow(_scored(own, scale, _positives(positives)), _SCORED).distinct()
                     .withColumn("n", F.row_number().over(near_first)).where(F.col("n") <= positives), "positives")
        tops = np.full((len(ids), positives), _NONE)
        known = near.select("anchor", "n", "score").toArrow()
        order = np.argsort(ids)
        tops[order[np.searchsorted(ids, known["anchor"].to_numpy(), sorter=order)], known["n"].to_numpy() - 1] = known["score"].to_numpy()
        far = candidates.mapInArrow(_scored(own | {"tops": tops}, scale, _negatives(negatives, lowest)), _SCORED)
        ranked = (near.drop("n").unionByName(far).repartition("anchor")
                  .sortWithinPartitions("anchor", F.desc("score"), "negative", "id"))
        found.append(saved(ranked.mapInArrow(_windows(positives, negatives, lowest), "anchor_id long, positive_id long, rank int, "
                                             "negative_id long, positive_score long, negative_score long"), "hard-negatives"))
    return reduce(DataFrame.unionByName, found)
