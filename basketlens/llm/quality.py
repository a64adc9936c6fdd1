"""Text quality by the votes of similar labelled texts.

Texts become vectors of their words, of how their characters follow one another
and of how often words repeat, weighted and reduced by latent semantic analysis. All labelled
vectors go to every task; each text is compared with all of them in blocks, and its
nearest neighbours vote with the weight of their similarity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled texts that vote, chosen by hash from all of them.
MAX_LABELLED = 3000
DIMENSIONS = 32
NEIGHBOURS = 15
_BLOCK = 1 << 22


def _character_classes() -> np.ndarray:
    """Lower case, upper case, digits, white space and non-ASCII each are a
    class, and so is every ASCII punctuation mark."""
    classes = np.zeros(256, np.uint16)
    for b in range(128):
        c = chr(b)
        classes[b] = (1 if c.islower() else 2 if c.isupper() else 3 if c.isdigit() else 4 if c == "\n"
                      else 5 if b <= 32 or b == 127 else 0)
    marks = np.flatnonzero(classes[:128] == 0)
    classes[marks] = 6 + np.arange(len(marks))
    return classes


_CLASS = _character_classes()
_CLASSES = int(_CLASS.max()) + 1
#: Pairs of classes, words that repeat the word before, and other words.
_SHAPES = _CLASSES**2 + 2
#: Buckets that words are hashed to.
_BUCKETS = 2048
TERMS = _SHAPES + _BUCKETS
#: Words are runs of digits, ASCII letters and non-ASCII characters.
_TO_SPACE = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))


def term_counts(text: bytes | None) -> np.ndarray:
    text = text or b""
    counts = np.zeros(TERMS, np.float32)
    for at in range(0, len(text), _BLOCK):
        codes = _CLASS[np.frombuffer(text, np.uint8, min(_BLOCK + 1, len(text) - at), at)]
        counts[:_SHAPES - 2] += np.bincount(codes[:-1] * np.uint16(_CLASSES) + codes[1:], minlength=_SHAPES - 2)
    words = text.split()
    repeats = sum(map(eq, words, islice(words, 1, None)))
    counts[_SHAPES - 2:_SHAPES] = repeats, len(words) - repeats
    for word, n in Counter(text.lower().translate(_TO_SPACE).split()).items():
        counts[_SHAPES + crc32(word) % _BUCKETS] += n
    return counts


class NeighbourVote:
    """Latent vectors of labelled texts, and the votes of the nearest."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        self.weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        terms = self._terms(counts)
        self.axes = self._main_axes(terms)
        self.vectors, self.labels = self._unit(terms @ self.axes), labels.astype(np.float32)

    @staticmethod
    def _main_axes(terms: np.ndarray) -> np.ndarray:
        """The directions in which the rows are longest, by repeated projection:
        a matrix of all pairs of terms would take much more memory."""
        axes = np.random.default_rng(0).standard_normal((terms.shape[1], 2 * DIMENSIONS), np.float32)
        for _ in range(20):
            axes = np.linalg.qr(terms.T @ (terms @ axes))[0]
        rows = terms @ axes
        _, turn = np.linalg.eigh(rows.T @ rows)
        return np.ascontiguousarray(axes @ turn[:, ::-1][:, :DIMENSIONS])

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)

    def _terms(self, counts: np.ndarray) -> np.ndarray:
        """Weighted terms; shapes and words count alike, however many there are."""
        terms = np.log1p(counts)
        terms *= self.weights
        for part in (terms[:, :_SHAPES], terms[:, _SHAPES:]):
            part /= np.maximum(np.sqrt(np.einsum("ij,ij->i", part, part)), 1e-12)[:, None]
        return terms

    def score(self, counts: np.ndarray) -> np.ndarray:
        near = self._unit(self._terms(counts) @ self.axes) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, best, 1), 1e-6) ** 16
        return np.clip((votes * self.labels[best]).sum(axis=1) / votes.sum(axis=1), 0, 1).astype(float)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, counts = [], []
        for text in batch.column("text"):
            row = term_counts(text.as_py())
            terms.append(np.flatnonzero(row).astype(np.int32).tobytes())
            counts.append(row[row > 0].tobytes())
        yield pa.record_batch([pa.array(terms, pa.binary()), pa.array(counts, pa.binary()), batch.column("label")],
                              ["terms", "counts", "label"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> NeighbourVote | None:
    """Learn from the labelled rows of ``docs``: at most ``MAX_LABELLED``, chosen
    by hash. Rows without a label or text teach nothing; None if none is left."""
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label"))
              .join(docs.select(F.col(id_col).alias("_id"), F.octet_length(text_col).alias("bytes")).where("bytes > 0").select("_id"), "_id", "left_semi")
              .orderBy(F.xxhash64("_id"), "label").limit(MAX_LABELLED))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("text")).where("octet_length(text) > 0")
    rows = (texts.join(F.broadcast(chosen), "_id").select("text", "label")
            .mapInArrow(_counted, "terms binary, counts binary, label double").toPandas())
    if rows.empty:
        return None
    counts = np.zeros((len(rows), TERMS), np.float32)
    for row, terms, n in zip(counts, rows["terms"], rows["counts"]):
        row[np.frombuffer(terms, np.int32)] = np.frombuffer(n, np.float32)
    return NeighbourVote(counts, rows["label"].to_numpy())


def quality_of(docs: DataFrame, model: NeighbourVote | None):
    """A function from a text column to its quality from 0 to 1. NULL and empty
    texts have quality 0, and so has every text if there is no model."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for at in range(0, len(texts) if shared.value else 0, 512):
            part = [t.as_py() for t in texts.slice(at, 512)]
            full = np.array([bool(t) for t in part])
            scores[at:at + 512] = np.where(full, shared.value.score(np.stack([term_counts(t) for t in part])), 0.0)
        return pa.array(scores, pa.float64())

    function = F.arrow_udf(score, "double").asNondeterministic()
    return lambda text: function((text if isinstance(text, Column) else F.col(text)).cast("binary"))
