"""Benchmark decontamination: find and remove benchmark passages in a corpus.

The windows of ``n`` consecutive words of all benchmark items are sent to every
task as a hash set, and each document is scanned once against it. A hit is
confirmed on the words themselves, so equal hashes alone never remove text.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.windows import window_hashes, word_bounds

#: Largest benchmark, in bytes of text, whose windows are sent to all tasks.
MAX_BENCHMARK_BYTES = 64 << 20

#: Words are runs of digits, ASCII letters and non-ASCII characters.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TO_SPACE = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_FLAG_BITS = 22

SCAN_TYPE = ("struct<n_words: bigint, n_hit: bigint, items: array<string>, "
             "spans: array<struct<start: bigint, end: bigint>>>")


def _words(text: str | None) -> bytes:
    return b" ".join((text or "").encode("utf-8", "replace").lower().translate(_TO_SPACE).split())


class _Windows:
    """The benchmark's windows by hash, and a bit table that rules most out."""

    def __init__(self, items: list[tuple[str | None, str | None]], n: int):
        self.found: dict[int, dict[int, tuple[bytes, set[str]]]] = {}
        for name, text in items:
            joined = _words(text)
            starts, ends = word_bounds(joined)
            k = min(n, len(starts))
            if not k:
                continue
            table = self.found.setdefault(k, {})
            for i, h in enumerate(window_hashes(joined, starts, ends, k).tolist()):
                names = table.setdefault(h, (joined[starts[i]:ends[i + k - 1]], set()))[1]
                if name is not None:
                    names.add(name)
        self.flags = {}
        for k, table in self.found.items():
            self.flags[k] = np.zeros(1 << _FLAG_BITS, bool)
            self.flags[k][np.array(list(table), np.uint64) & np.uint64((1 << _FLAG_BITS) - 1)] = True

    def scan(self, text: str | None) -> dict:
        joined = _words(text)
        starts, ends = word_bounds(joined)
        steps, items = np.zeros(len(starts) + 1, np.int64), set()
        for k, table in self.found.items():
            hashes = window_hashes(joined, starts, ends, k)
            for i in np.flatnonzero(self.flags[k][hashes & np.uint64((1 << _FLAG_BITS) - 1)]).tolist():
                words, names = table.get(int(hashes[i]), (None, None))
                if words is not None and words == joined[starts[i]:ends[i + k - 1]]:
                    steps[i] += 1
                    steps[i + k] -= 1
                    items |= names
        hit = np.cumsum(steps[:-1]) > 0
        return {"n_words": len(starts), "n_hit": int(hit.sum()), "items": sorted(items),
                "spans": _spans(text, hit) if hit.any() else []}


def _spans(text: str, hit: np.ndarray) -> list[dict]:
    """Character offsets of the runs of hit words."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    bounds = [m.span() for m in _WORD.finditer(text)]
    return [{"start": bounds[a][0], "end": bounds[b - 1][1]} for a, b in edges.reshape(-1, 2).tolist()]


def scan_for_benchmark(docs: DataFrame, benchmark: DataFrame, n: int = 13, text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", out_col: str = "scan") -> DataFrame:
    """``docs`` with a struct column ``out_col``: ``n_words``, ``n_hit`` (words
    inside any benchmark window), ``items`` (ids of the items with such windows,
    sorted as strings) and ``spans`` (character offsets, end exclusive).

    A-Z is lower-cased and punctuation ignored. An item of fewer than ``n``
    words, but not none, is one window of its own length. NULL and wordless
    texts have no words and no hits; wordless items have no windows. An item
    without an id still marks words but is not listed. An existing column of
    the name ``out_col`` is replaced. A benchmark of more than
    ``MAX_BENCHMARK_BYTES`` raises: scan for its parts one after the other.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text_col))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes of text; at most {MAX_BENCHMARK_BYTES} fit each task")
    items = [tuple(r) for r in benchmark.select(F.col(item_col).cast("string"), item_text_col).collect()]
    shared = docs.sparkSession.sparkContext.broadcast(items)
    cache: list[_Windows] = []

    def scan(texts: pa.Array) -> pa.Array:
        if not cache:
            cache.append(_Windows(shared.value, n))
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array([cache[0].scan(t.as_py()) for t in texts], pa.struct(
            [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(span))]))

    return docs.withColumn(out_col, F.arrow_udf(scan, SCAN_TYPE).asNondeterministic()(F.col(text_col)))


def is_contaminated(scan: str = "scan", percent: int = 5):
    """Whether hit words make up at least ``percent`` of a document's words."""
    hit, words = F.col(scan)["n_hit"], F.col(scan)["n_words"]
    return (hit > 0) & (100 * hit >= percent * words)


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def cut(text: str | None, gone: list[dict]) -> str | None:
        if not gone:
            return text
        edges = reduce(lambda done, s: [*done, s["start"], s["end"]], gone, [0]) + [len(text)]
        return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))

    return pa.array([cut(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", percent: int = 5,
                  text_col: str = "text", **options) -> DataFrame:
    """``docs`` without contaminated documents (``remove="documents"``), or with
    the benchmark's passages cut out of them (``remove="spans"``). Documents
    below ``percent`` stay as they are. Columns stay the same."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    scanned = scan_for_benchmark(docs, benchmark, text_col=text_col, out_col="_benchmark_scan", **options)
    bad = is_contaminated("_benchmark_scan", percent)
    if remove == "documents":
        return scanned.where(~bad).drop("_benchmark_scan")
    cut = F.arrow_udf(_without, "string")(F.col(text_col), F.when(bad, F.col("_benchmark_scan")["spans"]))
    return scanned.withColumn(text_col, cut).drop("_benchmark_scan")
