"""Terms of texts, counted in numpy on packed integers.

A term is a run of letters: ASCII letters, A-Z in lower case, and everything
beyond ASCII.  Terms are told apart by their length.  Up to 8 bytes fit in one
unsigned 64-bit word and up to 16 in two, so these are put in order by radix
passes over 16-bit digits and counted as runs.  Longer terms go to buckets of
similar length and are sorted as byte strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LETTER = np.zeros(256, dtype=bool)
_LETTER[128:] = _LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Runs(NamedTuple):
    """Equal terms of one group: where the first lies, how many there are and in how many texts."""

    start: np.ndarray
    length: np.ndarray
    group: np.ndarray
    count: np.ndarray
    texts: np.ndarray


def radix_order(words: list[np.ndarray], first: np.ndarray) -> np.ndarray:
    """A stable order by ``words``, most significant first, that starts from the order ``first``."""
    order = first
    for word in reversed(words):
        for shift in (0, 16, 32, 48):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]  # a radix sort, for 16-bit integers
    return order


def _runs(order: np.ndarray, differs: np.ndarray, start, length, group, text) -> Runs:
    """Run counts of terms in ``order``; ``differs`` tells where a neighbour has another term."""
    group, text = group[order], text[order]
    new_group = np.ones(len(order), dtype=bool)
    new_group[1:] = differs | (group[1:] != group[:-1])
    new_text = new_group.copy()
    new_text[1:] |= text[1:] != text[:-1]
    at = np.flatnonzero(new_group)
    return Runs(start[order][at], length[order][at], group[at], np.diff(at, append=len(order)),
                np.add.reduceat(new_text.astype(np.int64), at))


def _packed(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Up to 8 bytes from each start as one big-endian word, zero beyond ``length``; ``data`` has 8 spare bytes."""
    at_every_byte = np.ndarray(len(data) - 7, dtype=">u8", buffer=data, strides=(1,))
    spare = (8 * (8 - np.clip(length, 0, 8))).astype(np.uint64)
    word = at_every_byte[np.minimum(start, len(data) - 8)].astype(np.uint64)
    return np.where(length > 0, (word >> np.minimum(spare, np.uint64(63))) << np.minimum(spare, np.uint64(63)), np.uint64(0))


def count_terms(data: np.ndarray, bounds: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, list[Runs]]:
    """Count the terms of texts that lie one after another in ``data``.

    Text ``i`` reaches from ``bounds[i]`` to ``bounds[i + 1]`` and belongs to
    ``groups[i]``, which is below 65,536.  Returns the bytes that the runs'
    starts refer to, in lower case, and the runs.
    """
    data = np.concatenate([_LOWER[data], np.zeros(8, np.uint8)])
    letter = _LETTER[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[1:-1] = letter[1:] != letter[:-1]
    edge[0] = letter[0]
    edge[bounds] = True  # no term crosses from one text to the next
    at = np.flatnonzero(edge)
    at = at[at < len(data)]
    inside = letter[at]
    start, length = at[inside], np.diff(at, append=len(data))[inside]
    text = np.searchsorted(bounds, start, side="right") - 1
    group = groups[text]

    found = []
    for low, high in ((1, 8), (9, 16)):
        of = (length >= low) & (length <= high)
        if of.any():
            s, n, g, t = start[of], length[of], group[of], text[of]
            words = [_packed(data, s, n)] + ([_packed(data, s + 8, n - 8)] if high > 8 else [])
            order = radix_order(words, np.argsort(g.astype(np.uint16), kind="stable"))
            ordered = [w[order] for w in words]
            differs = np.logical_or.reduce([w[1:] != w[:-1] for w in ordered])
            found.append(_runs(order, differs, s, n, g, t))
    long = length > 16
    width = np.ceil(np.log2(np.maximum(length, 1))).astype(np.int64)
    for w in np.unique(width[long]).tolist():
        of = long & (width == w)
        s, n, g, t = start[of], length[of], group[of], text[of]
        # Terms hold no zero byte, so zeros beyond their end cannot make two of them equal.
        terms = np.array([data[a:a + m].tobytes() for a, m in zip(s.tolist(), n.tolist())], dtype=f"S{1 << w}")
        by_group = np.argsort(g, kind="stable")
        order = by_group[np.argsort(terms[by_group], kind="stable")]
        found.append(_runs(order, terms[order][1:] != terms[order][:-1], s, n, g, t))
    return data, found


def term_array(data: np.ndarray, runs: Runs) -> pa.Array:
    """The runs' terms as an Arrow string array."""
    ends = np.cumsum(runs.length)
    at = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(runs.start - (ends - runs.length), runs.length)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])


def text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``block_bytes``: first row, row after the last, their bytes and bounds."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    cuts = np.flatnonzero(np.diff((bounds[1:] - bounds[0]) // block_bytes)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
        yield a, b, data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]
