"""The prefix trie against one built turn by turn; all conversations are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from geopulse.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn int, role string, text string, depth string, path int"  # with clashing names
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = []
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        parents = {x[:-1] for x in members if x}
        words = lambda x: len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) if x else 0
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(x) == len(node) + 1 for x in below), sum(x not in parents for x in below),
                    sum((len(members[x]) - 1) * words(x) for x in below), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(seed, n=140):
    rng = random.Random(seed)
    conversations = {}
    for c in rng.sample(range(-50, 100_000), n):
        old = rng.choice(list(conversations.values())) if conversations and rng.random() < 0.8 else []
        new = [(rng.choice(["user", "tool", ""]), rng.choice(["", "a b", "a  b\tc", "x" * 30])) for _ in range(rng.choice([0, 0, 1, 2, 5]))]
        conversations[c] = [*old[:rng.randrange(len(old) + 1)], *new]
    for c in range(200_000, 200_040):  # a common conversation, longer than one step of the layout
        conversations[c] = [("user", f"turn {i}") for i in range(19 + c % 2)]
    return conversations


@pytest.mark.parametrize("shards", [None, 1, 7, 60])
def test_trie_equals_plain_one(spark, monkeypatch, shards):
    monkeypatch.setattr(pt, "PIECE_IDS", 3)
    conversations = made_up(shards or 0)
    rows = [(c, i, role or None, text or None, "d", i) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows = [(c, None if i == 0 else i, *rest) for c, i, *rest in rows] + [(None, 1, "user", "of no conversation", None, None)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2 + [(None,)], "conv_id long")
    found = pt.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), ids, shards).select(COLUMNS).collect()
    assert sorted(map(tuple, found), key=str) == plain(conversations)


def test_no_or_turnless_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert pt.prefix_trie(none).collect() == []
    found = pt.prefix_trie(none, spark.createDataFrame([(5,), (12,)], "conv_id long")).select(COLUMNS).collect()
    assert list(map(tuple, found)) == plain({5: [], 12: []})
