"""SimHash near-duplicates against brute force; texts and fingerprints are made up for the tests."""

import random
import re

import numpy as np
import pytest
import xxhash

from geopulse.llm import simhash
from geopulse.llm.golay import SEGMENTS, codeword_indices, fuzzy_keys
from tests.llm.test_corpus_operators import odd_rows, prose

SCHEMA = "doc_id long, text string, node string, key string"  # with clashing names


def components(ids, values):
    parent = {i: i for i in range(len(ids))}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if ((values[i] ^ values[j]) % (1 << 64)).bit_count() <= 4:
                parent[root(i)] = root(j)
    least = {}
    for i, doc in enumerate(ids):
        least[root(i)] = min((x for x in (doc, least.get(root(i))) if x is not None), default=None)
    return [least[root(i)] for i in range(len(ids))]


def test_words_one_bit_apart_share_a_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 3_000)
    mine = codeword_indices(words)
    assert all(len(set(row.tolist())) in (1, 6) for row in mine)
    for bit in range(23):
        theirs = codeword_indices(words ^ (1 << bit))
        assert (mine[:, :, None] == theirs[:, None, :]).any(axis=(1, 2)).all()


def test_fingerprints_within_four_bits_share_a_key():
    rng = random.Random(2)
    for trial in range(400):
        bits = rng.sample(range(64), rng.randrange(5))
        if trial % 2:  # at least one error in each segment, the hardest case
            bits = [rng.randrange(at, at + n) for at, n in SEGMENTS] + [rng.randrange(64)]
        x = rng.getrandbits(64)
        y = x
        for b in set(bits):
            y ^= 1 << b
        row, key = fuzzy_keys(np.array([x, y], dtype=np.uint64))
        assert set(key[row == 0].tolist()) & set(key[row == 1].tolist())
        assert len(set(key[row == 0].tolist())) == (row == 0).sum() <= 342


def test_fingerprint_of_text():
    for text in ["", "  \n", "one", "One two\tTHREE", "é É a  b c d e " * 9, prose(3, 500)]:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
        grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode()) % (1 << 64) == value


def test_long_texts_are_taken_in_pieces(monkeypatch):
    text = prose(4, 3_000).encode()
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "CHUNK_BYTES", 5)
    assert simhash.fingerprint(text) == whole


@pytest.mark.parametrize("slice_rows", [2_000, 7])
def test_links_of_scattered_copies(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(simhash, "SLICE_ROWS", slice_rows)
    rng, values = random.Random(slice_rows), set()
    for centre in range(4):  # balls of fingerprints around a few centres, chains between them, and strangers
        x = rng.getrandbits(64)
        for _ in range(120):
            y = x
            for b in rng.sample(range(64), rng.randrange(8)):
                y ^= 1 << b
            values.add(y)
    values |= {rng.getrandbits(64) for _ in range(200)}
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    found = dict(simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "node long")).collect())
    expected = components(list(range(len(values))), values)
    got = [found.get(v, v) for v in values]
    assert len(set(got)) == len(set(expected)) == len(set(zip(got, expected)))


def test_documents(spark):
    rows = [(i, t, "n", "k") for i, t, *_ in odd_rows()] + [(900 + i, prose(50 + i % 9, 90) + " end" * (i // 9), None, None) for i in range(27)]
    result = simhash.simhash_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    values = [simhash.fingerprint((t or "").encode()) for _, t, *_ in rows]
    expected = [(i, f"{v % (1 << 64):016x}", c) for (i, *_), v, c in zip(rows, values, components([r[0] for r in rows], values))]
    assert sorted(map(tuple, result), key=str) == sorted(expected, key=str)
    assert simhash.simhash_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
