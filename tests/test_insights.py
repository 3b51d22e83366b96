"""Stories and alert briefings against plain recomputation; all documents are made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

from geopulse.operators import graph
from geopulse.operators.graph import connected_components
from geopulse.plans import insights

DAY = dt.date(2024, 1, 1)


def test_stories_join_through_chains(spark, scratch):
    rng = random.Random(3)
    docs = [(f"r{i}", DAY + dt.timedelta(days=i % 50), rng.choice(["AA", "BB", None]), rng.choice([None, 1.0, -2.5]),
             rng.choices(["X", "Y", "Z"], k=rng.randrange(3)), rng.choices(range(160), k=rng.randrange(4))) for i in range(90)]
    docs += [(f"c{i}", DAY, "CC", 0.0, ["Q"], [1000 + i, 1001 + i]) for i in range(40)]  # one long chain
    docs += [("n", DAY, None, None, None, None), ("u", DAY, "AA", 1.0, [], [5000])]  # no citation, an unknown event
    known = [*range(150), *range(150), *range(1000, 1050)]
    found = insights.stories(
        spark.createDataFrame(docs, "record_id string, doc_date date, country string, tone_avg double, themes array<string>, event_ids array<long>"),
        spark.createDataFrame([(e,) for e in known], "event_id long"), scratch)
    root = {e: e for e in known}

    def top(e):
        while root[e] != e:
            e = root[e]
        return e

    told = {}
    for r in docs:
        cited = [e for e in r[5] or [] if e in root]
        for e in cited:
            a, b = sorted((top(cited[0]), top(e)))
            root[b] = a
        if cited:
            told[r[0]] = cited[0]
    groups, events = defaultdict(list), defaultdict(set)
    for r in docs:
        if r[0] in told:
            groups[top(told[r[0]])].append(r)
            events[top(told[r[0]])] |= {e for e in r[5] if e in root}
    most = lambda values: min(Counter(values).items(), key=lambda x: (-x[1], x[0]), default=(None,))[0]
    expected = []
    for story, rows in groups.items():
        tones = [r[3] for r in rows if r[3] is not None]
        expected.append((story, len(events[story]), len(rows), min(r[1] for r in rows), max(r[1] for r in rows),
                         most([r[2] for r in rows if r[2]]), most([t for r in rows for t in set(r[4])]),
                         round(sum(tones) / len(tones), 6) if tones else None))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    written = {r.event_id: r.story_id for r in spark.read.parquet(f"{scratch}/events").collect()}
    assert written == {e: s for s, es in events.items() for e in es}


def test_components_are_the_same_in_one_task_and_in_steps(spark):
    rng = random.Random(8)
    edges = [(rng.randrange(-300, 300), rng.randrange(-300, 300)) for _ in range(260)] + [(i, i + 1) for i in range(1000, 1100)] + [(7, 7)]
    table = spark.createDataFrame(edges, "a long, b long").repartition(5)
    one, steps = (sorted(map(tuple, connected_components(table, n).collect())) for n in (1_000, 0))
    assert one == steps and dict(one)[1100] == 1000
    assert all(component <= node and dict(one)[component] == component for node, component in one)
    for n in (1_000, 0):
        assert connected_components(table.limit(0), n).collect() == []


def test_a_large_edge_table_soon_fits_one_task(spark, monkeypatch):
    nodes = random.Random(5).sample(range(10_000), 2_000)  # one long chain in mixed order
    kept, keep = [], graph._kept
    monkeypatch.setattr(graph, "_kept", lambda df: kept.append(keep(df)) or kept[-1])
    found = connected_components(spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long"), 1_500).collect()
    assert sorted(map(tuple, found)) == [(n, min(nodes)) for n in sorted(nodes)]
    assert len(kept) <= 8


def test_briefing_ranks_what_is_unusual(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    rows = [("AA", day(0), 1.0, ["WAR", "WAR", "ALL"]), ("AA", day(0), None, ["WAR", "ALL", "NEW"]), ("AA", day(1), 5.0, ["ALL"]),
            ("AA", day(2), 5.0, ["ALL", "NEW"]), ("BB", day(0), 1.0, ["WAR"])]
    labelled = spark.createDataFrame(rows, "country string, doc_date date, tone_avg double, themes array<string>")
    alerts = spark.createDataFrame([("AA", day(0)), ("AA", day(9)), ("BB", day(0))], "country string, event_date date")
    assert list(map(tuple, insights.alert_briefing(alerts, labelled).collect())) == [("AA", day(0), 1, "WAR", 0.5, 2, 1.0)]
