"""Hashes of every run of k consecutive words of a text, computed with numpy.

A text is first reduced to its words joined by single spaces (UTF-8). The hash
of a run is a polynomial over its bytes, taken from running sums, so the cost
per text does not depend on k. Long texts are hashed in blocks of words, which
bounds the memory to a few times the text.
"""

from __future__ import annotations

import numpy as np

_BLOCK_WORDS = 1 << 14
_MULTIPLIER = 0x9E3779B97F4A7C15
_FINISH = np.uint64(0xFF51AFD7ED558CCD)
_SHIFT = np.uint64(32)
_BYTE_VALUES = np.random.RandomState(7).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)


def _powers_of(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, at least n."""
    if len(_tables.get("up", ())) < n:
        size = 1 << max(16, (n - 1).bit_length())
        _tables["up"] = _powers_of(_MULTIPLIER, size)
        _tables["down"] = _powers_of(pow(_MULTIPLIER, -1, 2**64), size)
    return _tables["up"], _tables["down"]


def space_words(text: bytes | None) -> bytes:
    """The words between ASCII white space, A-Z lower-cased, joined by spaces."""
    return b" ".join((text or b"").lower().split())


def word_bounds(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of a joined text start and end."""
    if not joined:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    return np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(joined)]))


def window_hashes(joined: bytes, starts: np.ndarray, ends: np.ndarray, k: int) -> np.ndarray:
    """One 64-bit hash per run of k words; equal runs have equal hashes."""
    n = len(starts) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    data = np.frombuffer(joined, np.uint8)
    parts = []
    for a in range(0, n, _BLOCK_WORDS):
        b = min(n, a + _BLOCK_WORDS)
        low, high = starts[a], ends[b + k - 2]
        up, down = _powers(int(high - low) + 1)
        sums = np.empty(high - low + 1, np.uint64)
        sums[0] = 0
        np.cumsum(_BYTE_VALUES[data[low:high]] * up[:high - low], out=sums[1:])
        first = starts[a:b] - low
        h = (sums[ends[a + k - 1:b + k - 1] - low] - sums[first]) * down[first]
        h ^= h >> _SHIFT
        h *= _FINISH
        h ^= h >> _SHIFT
        parts.append(h)
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def shingle_set(text: bytes | None, k: int) -> np.ndarray:
    """Sorted distinct hashes of the k-word shingles of a text; a text of
    fewer words has its whole word sequence as the only one."""
    joined = space_words(text)
    starts, ends = word_bounds(joined)
    if not len(starts):
        return np.empty(0, np.uint64)
    hashes = window_hashes(joined, starts, ends, min(k, len(starts)))
    hashes.sort()
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]
