"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a sample of its
labelled text. A text is parsed greedily into the longest phrases that the
sample contains; the language that needs the fewest phrases per character wins.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bounds of the sample that each language is learned from.
SAMPLE_TEXTS = 128
SAMPLE_CHARS = 400
#: Symbols that are told apart, the most frequent first; 0 stands for any run
#: of non-letters, 1 for all other letters, the last for padding.
_SYMBOLS = 64
_PAD = _SYMBOLS - 1
_BLOCK = 512
_BATCH_CHARS = 1 << 22

UNKNOWN = "und"


def _suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``codes``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in codes:
        new, at = len(moves), last
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            target = moves[at][c]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = link[new] = copy
                while at >= 0 and moves[at].get(c) == target:
                    moves[at][c] = copy
                    at = link[at]
        last = new
    return moves


def _parser(codes: list[int]) -> np.ndarray:
    """A table over (state, symbol): where a parse goes on, times two, plus one
    if a new phrase starts there."""
    moves = _suffix_automaton(codes)
    first = np.ones(_SYMBOLS, np.int32)
    for c, to in moves[0].items():
        first[c] = 2 * _SYMBOLS * to + 1
    first[_PAD] = 0
    table = np.tile(first, (len(moves), 1))
    for state, to in enumerate(moves[1:], 1):
        if to:
            table[state, list(to)] = 2 * _SYMBOLS * np.fromiter(to.values(), np.int32, len(to))
    return table.ravel()


class CrossParser:
    """Texts by language, learned from (language, text) samples."""

    def __init__(self, samples: list[tuple[str, str]]):
        letters = Counter(c for _, text in samples for c in text.lower() if c.isalpha())
        self.symbol = {c: i for i, (c, _) in enumerate(sorted(letters.most_common(_SYMBOLS - 3)), 2)}
        self.known: np.ndarray = np.zeros(0x250, np.uint8)
        for i in range(len(self.known)):
            self.known[i] = self._code(chr(i))
        by_language: dict[str, list[int]] = {}
        for language, text in samples:
            by_language.setdefault(language, []).extend([*self.codes(text).tolist(), 0])
        self.languages = sorted(by_language)
        self.tables = [_parser(by_language[x]) for x in self.languages]

    def _code(self, c: str) -> int:
        return self.symbol.get(c, 1) if c.isalpha() else 0

    def codes(self, text: str | None) -> np.ndarray:
        """One symbol per letter, and one per run of other characters."""
        points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
        out = self.known[np.minimum(points, len(self.known) - 1)]
        for i in np.flatnonzero(points >= len(self.known)).tolist():
            out[i] = self._code(chr(points[i]))
        return out[(out != 0) | (np.concatenate(([1], out[:-1])) != 0)]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases per text and language. Every block of a text starts anew."""
        blocks = np.array([-(-len(x) // _BLOCK) for x in texts])
        codes = np.full((int(blocks.sum()), _BLOCK), _PAD, np.uint8)
        flat, at = codes.reshape(-1), 0
        for x, n in zip(texts, blocks.tolist()):
            flat[at:at + len(x)] = x
            at += n * _BLOCK
        codes = np.ascontiguousarray(codes.T)
        owner = np.repeat(np.arange(len(texts)), blocks)
        counts = np.zeros((len(texts), len(self.tables)))
        for j, table in enumerate(self.tables):
            state, new = np.zeros(codes.shape[1], np.int32), np.zeros(codes.shape[1], np.int32)
            for column in codes:
                moved = table[state + column]
                new += moved & 1
                state = moved >> 1
            counts[:, j] = np.bincount(owner, new, len(texts))
        return counts

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        coded = [self.codes(t) for t in texts]
        rates = self.phrases(coded) / np.array([[max(1, len(x))] for x in coded])
        best = rates.argmin(axis=1) if self.tables else np.zeros(len(texts), int)
        out = []
        for x, row, i in zip(coded, rates, best.tolist()):
            known = len(row) and x.any()
            out.append((self.languages[i], float(1 / ((row[i] / row) ** 4).sum())) if known else (UNKNOWN, 0.0))
        return out


def sample_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> list[tuple[str, str]]:
    """At most ``SAMPLE_TEXTS`` pieces of ``SAMPLE_CHARS`` characters per
    language, chosen by hash from all rows that have a language."""
    text = F.col(text_col)
    middle = F.greatest(F.lit(1), (F.length(text) / 2 - SAMPLE_CHARS // 2).cast("int"))
    rows = (labelled.where(F.col(lang_col).isNotNull() & (F.length(text) > 0))
            .select(F.col(lang_col).alias("lang"), F.xxhash64(text).alias("h"),
                    F.substring(text, middle, F.lit(SAMPLE_CHARS)).alias("piece"))
            .groupBy("lang", F.pmod("h", F.lit(SAMPLE_TEXTS))).agg(F.min_by("piece", F.struct("h", "piece")).alias("piece"))
            .orderBy("lang", "piece"))
    return [(r["lang"], r["piece"]) for r in rows.select("lang", "piece").collect()]


def language_of(docs: DataFrame, samples: list[tuple[str, str]]):
    """A function from a text column to ``struct<lang: string, score: double>``.

    The score, from 0 to 1, is higher the fewer phrases the winner needs than
    the others. Ties go to the language that sorts first. NULL texts, texts
    without a letter, and all texts if there are no samples, are ``und``, score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)
    cache: list[CrossParser] = []

    def predict(texts: pa.Array) -> pa.Array:
        if not cache:
            cache.append(CrossParser(shared.value))
        found, waiting, size = [], [], 0
        for value in texts:
            waiting.append(value.as_py())
            size += len(waiting[-1] or "")
            if size >= _BATCH_CHARS:
                found += cache[0].predict(waiting)
                waiting, size = [], 0
        found += cache[0].predict(waiting) if waiting else []
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    function = F.arrow_udf(predict, "struct<lang: string, score: double>").asNondeterministic()
    return lambda text: function(text if isinstance(text, Column) else F.col(text))
