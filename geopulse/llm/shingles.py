"""Word shingles of whole texts as sets of 64-bit hashes, computed on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from geopulse.llm.common import ASCII_SPACE

# Bytes that are hashed at a time; a longer text is taken in several steps.
CHUNK_BYTES = 2 << 20

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[ord(c) for c in ASCII_SPACE]] = False
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _inverse(odd: int) -> int:
    """The multiplicative inverse of an odd number modulo 2^64."""
    return pow(odd, -1, 1 << 64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Shingler:
    """Turns texts into sorted arrays of distinct shingle hashes.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    with fewer words than a shingle is one shingle of all its words; a text
    without words has none.
    """

    def __init__(self, words: int = 5):
        self.words = words
        # A random value for each byte, the same in every task; A-Z take those of a-z.
        self.values = np.random.default_rng(20_240_607).integers(0, 1 << 64, 256, dtype=np.uint64)
        self.values[ord("A"):ord("Z") + 1] = self.values[ord("a"):ord("z") + 1]
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            steps = [np.full(n, x, dtype=np.uint64) for x in (_MULTIPLIER, np.uint64(_inverse(int(_MULTIPLIER))))]
            for s in steps:
                s[0] = 1
            self.powers, self.inverses = (np.multiply.accumulate(s) for s in steps)

    def _word_hashes(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word begins in ``data`` and its hash; no word crosses a text's bounds."""
        starts, hashes, begin = [], [], 0
        while begin < len(data):
            end = min(begin + CHUNK_BYTES, len(data))
            while end < len(data) and _IS_WORD[data[end]]:  # never cut a word
                step = np.flatnonzero(~_IS_WORD[data[end:end + CHUNK_BYTES]])
                end = end + int(step[0]) if len(step) else min(end + CHUNK_BYTES, len(data))
            part = data[begin:end]
            self._grow(len(part) + 1)
            word = _IS_WORD[part]
            first, last = word.copy(), word.copy()
            first[1:] &= ~word[:-1]
            last[:-1] &= ~word[1:]
            here = bounds[(bounds > begin) & (bounds < end)] - begin
            first[here] |= word[here]
            last[here - 1] |= word[here - 1]
            a, b = np.flatnonzero(first), np.flatnonzero(last)
            # With running sums of value * power, a word's polynomial is one difference.
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[part] * self.powers[:len(part)])])
            hashes.append(_mixed((sums[b + 1] - sums[a]) * self.inverses[a]))
            starts.append(a + begin)
            begin = end
        return (np.concatenate(starts), np.concatenate(hashes)) if starts else (np.zeros(0, int), np.zeros(0, np.uint64))

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The shingle set of each text; null counts as empty."""
        texts = texts.cast(pa.large_binary())
        if not len(texts):
            return
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        starts, hashes = self._word_hashes(data, bounds)
        at = np.searchsorted(starts, bounds).tolist()
        joined = np.zeros(max(0, len(hashes) - self.words + 1), dtype=np.uint64)
        for j in range(self.words):
            joined = joined * _MULTIPLIER + hashes[j:j + len(joined)]
        joined = _mixed(joined)
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= self.words:
                yield np.unique(joined[a:b - self.words + 1])
            elif b > a:
                short = np.uint64(b - a)
                for h in hashes[a:b]:
                    short = _mixed(np.array([short], dtype=np.uint64) * _MULTIPLIER + h)[0]
                yield np.array([short], dtype=np.uint64)
            else:
                yield np.zeros(0, dtype=np.uint64)
