"""Source divergence against a plain count of made-up texts."""

import random
import re
from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
import pytest

from geopulse.llm import source_divergence as sd

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"  # with clashing names
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, least):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    docs = [(lang or "", source or "", TERM.findall((text or "").translate(lower))) for _, text, lang, source, *_ in rows]
    held, counts = Counter(), defaultdict(Counter)
    for lang, source, terms in docs:
        held.update((lang, t) for t in set(terms))
        counts[lang, source].update(terms)
    out = []
    for lang in {d[0] for d in docs}:
        kept = [t for (x, t), n in held.items() if x == lang and n >= least]
        sources = [s for x, s in counts if x == lang]
        shares = {}
        whole = sum((counts[lang, s] for s in sources), Counter())
        for name, c in [*((s, counts[lang, s]) for s in sources), (None, whole)]:
            size = sum(c[t] for t in kept)
            shares[name] = {t: 1 + 10**9 * (c[t] + 2) // (size + 2 * len(kept)) for t in kept}
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            pairs = [(o, sum(gap(shares[s][t], shares[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, gap(shares[s][t], shares[None][t])) for t in kept if counts[lang, s][t] and shares[s][t] > shares[None][t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 10)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(items[:most])]
    return sorted(out)


def made_up_rows():
    rng = random.Random(5)
    words = [a + b * n for a, b, n in product("aBzé中", ("o", "Ruf", "ß"), (1, 3, 4, 6, 12))] + ["x" * 500, "x" * 500 + "y", "Ab", "ab"]
    rows = [(i, rng.choice(" ,.\n\0-9_").join(rng.choice(words[rng.randrange(3):]) for _ in range(rng.randrange(60))),
             rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "é", "zz", "", None]), "t", 1) for i in range(120)]
    return [*rows, rows[0], (None, None, None, None, None, None), (7, None, "fr", "a", None, None), (8, "one", "fr", "b", None, None)]


@pytest.mark.parametrize("limits", [{}, {"BLOCK_BYTES": 300, "TASK_COUNTS": 50, "TASK_SOURCES": 2}])
def test_divergence_equals_plain_count(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(sd, name, value)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    if limits:  # small blocks, counted in this process
        found = {}
        batch = pa.RecordBatch.from_pylist([{"lang": r[2] or "", "source": r[3] or "", "text": r[1] or ""} for r in rows])
        for part in sd._count_blocks(iter([batch])):
            for r in part.to_pylist():
                key = r["lang"], r["source"], r["term"]
                found[key] = tuple(map(sum, zip(found.get(key, (0, 0)), (r["n"], r["docs"]))))
        assert found == {(r["lang"], r["source"], r["term"]): (r["n"], r["docs"]) for r in sd.term_counts(docs).collect()}
    result = [tuple(r[c] for c in ("lang", "source", "part", "item", "value", "rank")) for r in sd.source_divergence(docs).collect()]
    assert sorted(result) == plain(rows, 10)


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
