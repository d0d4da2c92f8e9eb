"""Vectorised words and shingles of whole text batches.

A text is lower-cased (A-Z only) and split at ASCII white space. Words become
64-bit hashes by prefix sums over the batch's bytes, so no word is handled on
its own in Python and a batch costs a few passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64, for at least n positions."""
    if len(_POWERS.get("up", ())) < n:
        size = max(1 << 20, 1 << int(n - 1).bit_length())
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def lowered_bytes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes, A-Z lower-cased if asked, and the n + 1 offsets of the texts; null is empty."""
    texts = pa.array(texts, pa.large_string()) if not isinstance(texts, pa.Array) else texts.cast(pa.large_string())
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and len(texts) else np.zeros(0, np.uint8)
    return _LOWER[raw] if lower else raw, offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)


class Words:
    """The words of a batch of texts: where they start and end in ``data``, and each text's part ``at`` of them."""

    def __init__(self, texts: pa.Array, breaks: np.ndarray = _SPACE, lower: bool = True) -> None:
        """``breaks`` tells for each byte value whether it parts words; ``lower`` whether case is ignored."""
        self.data, offsets = lowered_bytes(texts, lower)
        solid = ~breaks[self.data]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(self.data))]
        first[cuts], last[cuts - 1] = solid[cuts], solid[cuts - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.at = np.searchsorted(self.starts, offsets)
        self._up, self._down = _powers(len(self.data) + 1)
        self._sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * self._up[: len(self.data)], out=self._sums[1:])

    def hashes(self, most: int | None = None) -> np.ndarray:
        """The 64-bit hash of every word, or of its first ``most`` bytes."""
        ends = self.ends if most is None else np.minimum(self.ends, self.starts + most)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._down[self.starts] + (ends - self.starts).astype(np.uint64))


def word_hashes(texts: pa.Array, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word of every text in order, and the n + 1 offsets of the texts' words."""
    words = Words(texts, breaks)
    return words.hashes(), words.at


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes: runs of ``width`` words, or all words if there are fewer."""
    words, offsets = word_hashes(texts)
    if len(words) >= width:
        runs = np.zeros(len(words) - width + 1, np.uint64)
        for i in range(width):
            runs = runs * np.uint64(_BASE) + words[i : len(words) - width + 1 + i]
        runs = mix(runs)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        if end - start >= width:
            yield np.unique(runs[start : end - width + 1])
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for i in range(start, end):
                whole = whole * np.uint64(_BASE) + words[i : i + 1]
            yield mix(whole)
        else:
            yield np.zeros(0, np.uint64)
