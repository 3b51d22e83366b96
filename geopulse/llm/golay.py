"""Fuzzy hash keys of 64-bit fingerprints from the binary Golay code.

The Golay code places 4,096 codewords among the 23-bit words so that each word
lies within 3 bits of exactly one of them.  A word one bit away from a codeword's
neighbourhood can fall to the next one, so a single index is not enough:

* Two words that differ in one bit have different parities.  The even one is
  keyed by its nearest codeword, which lies within 4 bits of the odd one.
* An odd word 3 bits away from its codeword is therefore keyed by all six
  codewords within 4 bits; one closer to its codeword has no other that near.

Two fingerprints that differ in up to 4 bits are found by the pigeonhole
principle over three segments.  Either a segment is equal, and another one has
at most 2 errors, so that one of its three parts is equal as well.  Or all
segments have errors: then two have exactly one each, and the third at most 2.
Every such case has a key that both fingerprints hold.  A key fixes 29 bits or
more, so few other fingerprints share it.
"""

from __future__ import annotations

from itertools import combinations, permutations

import numpy as np

# Coefficients of the code's generator polynomial, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR = 0b101011100011
# Bits of the three segments: first bit and length.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - 11)
    return word


def _errors(weight: int) -> list[int]:
    return [sum(1 << b for b in bits) for bits in combinations(range(23), weight)]


def _near_patterns() -> np.ndarray:
    """For each remainder, what leads a word to the codewords near it.

    First to the nearest, then to five more that are 4 bits away if the nearest
    is 3 bits away; otherwise the first pattern is repeated.
    """
    near = np.zeros((2048, 6), dtype=np.int64)
    for weight in range(4):
        for e in _errors(weight):
            near[_remainder(e)] = e
    filled = np.ones(2048, dtype=int)
    for e in _errors(4):
        r = _remainder(e)
        near[r, filled[r]] = e
        filled[r] += 1
    return near


_HIGH = np.array([_remainder(m << 11) for m in range(4096)], dtype=np.int64)
_NEAR = _near_patterns()


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Six codeword indices for each 23-bit word, of which all but the first may repeat it."""
    near = _NEAR[(words & 2047) ^ _HIGH[words >> 11]].copy()
    even = np.bitwise_count(words) % 2 == 0
    near[even] = near[even, :1]
    return (words[:, None] ^ near) >> 11


def _parts(words: np.ndarray, length: int) -> list[np.ndarray]:
    """The three parts of each segment, in 8 bits."""
    cut = [0, length // 3, 2 * length // 3, length]
    return [(words >> a) & ((1 << (b - a)) - 1) for a, b in zip(cut[:-1], cut[1:])]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)``: all keys of each fingerprint, once each.

    Any two fingerprints that differ in at most 4 bits share a key.
    """
    values = fingerprints.astype(np.uint64)
    words = [((values >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    parts = [_parts(w, n) for w, (_, n) in zip(words, SEGMENTS)]
    codes = [codeword_indices(w) for w in words]
    fresh = [np.concatenate([np.ones((len(c), 1), bool), c[:, 1:] != c[:, :1]], axis=1) for c in codes]
    odd = [np.bitwise_count(w).astype(np.int64) & 1 for w in words]
    rows, keys, table = [], [], 0
    every = np.arange(len(values))
    for a, b in permutations(range(3), 2):  # segment a is equal, and a part of segment b
        for part in parts[b]:
            rows.append(every)
            keys.append((table << 40) | (words[a] << 8) | part)
            table += 1
    for c in range(3):  # one error in each of a and b, and a part of segment c is equal
        a, b = (i for i in range(3) if i != c)
        row, i, j = np.nonzero(fresh[a][:, :, None] & fresh[b][:, None, :])
        # Both parities change, so their sum stays the same.
        pair = (((codes[a][row, i] << 12) | codes[b][row, j]) << 1) | (odd[a] ^ odd[b])[row]
        for part in parts[c]:
            rows.append(row)
            keys.append((table << 40) | (pair << 8) | part[row])
            table += 1
    return np.concatenate(rows), np.concatenate(keys)
