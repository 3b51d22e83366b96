"""Near-duplicate texts: an n-gram Jaccard join as a blocked sparse matrix product.

Documents are rows of a 0/1 matrix whose columns are word shingles; the product
of the matrix with its transpose holds every pair's overlap.  Only the parts of
it that can hold a link are computed:

1. Texts with equal shingle sets become one row.
2. A text of ``n`` shingles only links to one that shares three quarters of
   them.  Rows that share too few shingles with all others together are done;
   first by a fixed share of each set, the smallest hashes, then by whole sets.
3. The rest is grouped by shared rare shingles: any two linked texts share one
   among the rarest quarter of either (prefix filter), so no link leaves a group.
4. Within a group the product is computed in blocks of rows and columns.
   Overlaps are summed over the column blocks, pairs below the bound that follows
   from their sizes are dropped, and a block returns a spanning forest of its
   links, not all pairs.

All bounds are exact for the shingle sets, so no link is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.common import checkpointed, materialise
from geopulse.operators.graph import connected_components
from geopulse.llm.shingles import Shingler
from geopulse.operators.joins import bounded_broadcast
from geopulse.session import ship_package, table_path

SHINGLE_WORDS = 5
# Two texts link when 100 * overlap >= PERCENT * union.
PERCENT = 75
# Percent of a set, by smallest hash, that the first filter looks at.
LOW_PERCENT = 35
# Rows, and shingles, of a group that are compared in one task; a larger group takes several.
BLOCK_ROWS = 1_000
BLOCK_SHINGLES = 8_000_000
_COLUMNS = 2_048


def _least_overlap(n: str = "n") -> str:
    """SQL: shingles that a text of ``n`` must share with any text it links to."""
    return f"cast(ceil({n} * {PERCENT} / 100) as int)"


def shingle_sets(docs: DataFrame, low_percent: int | None = None) -> DataFrame:
    """``doc_id, node, n, grams`` of each row: the set's hash, its size and its shingles.

    ``low_percent`` keeps only that share of the shingles, those with the
    smallest hashes.  ``node`` is null for a text without words.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(SHINGLE_WORDS)
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                part = batch.slice(start, 1_000)
                sets = list(shingler.sets(part.column("text")))
                node = [int.from_bytes(hashlib.blake2b(s, digest_size=8).digest(), "little", signed=True) if len(s) else None
                        for s in sets]
                kept = sets if low_percent is None else [s[:-(-len(s) * low_percent // 100)] for s in sets]
                ends = np.cumsum([0, *map(len, kept)]).astype(np.int32)
                grams = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(node, pa.int64()), pa.array([len(s) for s in sets], pa.int32()), grams],
                    names=["doc_id", "node", "n", "grams"])
        pa.default_memory_pool().release_unused()  # the worker waits for its next task with little memory

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(
        run, "doc_id long, node long, n int, grams array<long>")


def _shared(postings: DataFrame) -> DataFrame:
    """The rows of ``postings`` ``(node, gram)`` whose shingle occurs in several nodes, with its row count as ``df``.

    Counts and rows come from one shuffle: both sides need the same columns, so
    they read the same exchange.  Nulls are ruled out first, or a later join
    would do so on one side only and make the exchanges differ.
    """
    dealt = postings.where("node is not null and gram is not null").repartition("gram")
    counts = dealt.groupBy("gram").agg(F.count("*").alias("df"), F.min("node").alias("low"), F.max("node").alias("high"))
    return dealt.join(counts.where("low < high").select("gram", "df").hint("shuffle_hash"), "gram")


def _possible_rows(nodes: DataFrame) -> DataFrame:
    """Nodes that may have a link, judged by the smallest hashes of each set.

    Of the ``p`` smallest hashes of a set, at most ``n - least_overlap`` are
    missing in a linked set, and what both share lies among the smallest hashes
    of one of them.  So a share of the lower part must be found elsewhere too.
    A partner's lower part may be shorter by the ratio of the sizes.
    """
    low = f"cast(ceil(n * {LOW_PERCENT} / 100) as int)"
    least = f"floor(({low} - (n - {_least_overlap()})) * {PERCENT} / 100) - 1"
    counts = _shared(nodes.select("node", F.explode("grams").alias("gram"))).groupBy("node").agg(F.count("*").alias("shared"))
    return counts.join(nodes.select("node", "n"), "node").where(f"shared >= greatest(1, {least})").select("node").distinct()


def _candidate_groups(rows: DataFrame) -> DataFrame:
    """``(node, component)``: groups that no link leaves, by shared shingles of the rarest quarter."""
    shared = _shared(rows.select("node", F.explode("grams").alias("gram")))
    rare = (shared.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("grams"))
            .join(rows.select("node", "n"), "node").where(f"size(grams) >= {_least_overlap()}")
            .select("node", F.explode(F.expr(f"slice(grams, 1, size(grams) - {_least_overlap()} + 1).gram")).alias("gram")))
    rare = checkpointed(rare)
    first = checkpointed(rare.groupBy("gram").agg(F.min("node").alias("a"), F.count("*").alias("df")).where("df > 1"))
    return connected_components(rare.join(first, "gram").select("a", F.col("node").alias("b")).distinct())


def overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Shared shingles of the rows ``left`` with the rows ``right``, summed over blocks of columns."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = df > 1
    column, owner = (np.cumsum(several) - 1)[column[several[column]]], owner[several[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(left), len(right)), dtype=np.float64)
    for start in range(0, int(several.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        block = np.zeros((len(sets), _COLUMNS), dtype=np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        total += block[left] @ block[right].T
    return total


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest of a symmetric link matrix."""
    edges, new = [], np.ones(len(linked), dtype=bool)
    for root in range(len(linked)):
        queue = [root] if new[root] else []
        new[root] = False
        while queue:
            i = queue.pop()
            found = np.flatnonzero(linked[i] & new)
            new[found] = False
            edges += [(i, j) for j in found.tolist()]
            queue += found.tolist()
    return edges


def _links(group: pd.DataFrame) -> pd.DataFrame:
    """Links of one block: all rows marked ``asks`` against all rows, as a spanning forest."""
    group = group.drop_duplicates("node").reset_index(drop=True)
    sets, every, asks = list(group["grams"]), np.arange(len(group)), np.flatnonzero(group["asks"])
    size = np.array([len(s) for s in sets])
    shared = overlaps(sets, asks, every)
    linked = np.zeros((len(group), len(group)), dtype=bool)
    linked[asks] = 100 * shared >= PERCENT * (size[asks][:, None] + size[None, :] - shared)
    edges = _forest(linked | linked.T)
    node = group["node"].to_numpy()
    return pd.DataFrame({"a": node[[i for i, _ in edges]], "b": node[[j for _, j in edges]]}, dtype="int64")


def _group_links(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` between linked nodes that connect whatever is linked within each group.

    A group beyond one block is dealt to several.  Each also holds the group's
    hub, its shortest row, so that copies in different blocks get connected.  Rows outside the group's main component then meet every
    block; pairs within that component need no comparison.
    """
    sized = rows.join(bounded_broadcast(groups), "node")
    blocks = checkpointed(sized.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum(F.col("n").cast("long")) / BLOCK_SHINGLES)).cast("int").alias("blocks"),
        F.min_by("node", F.struct("n", "node")).alias("hub")))
    placed = materialise(sized.join(blocks, "component").withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)")), "groups")
    schema, every = "a long, b long", F.expr("explode(sequence(0, blocks - 1))")
    own = placed.select("component", "block", "node", "grams", F.lit(True).alias("asks"))
    hubs = placed.where("blocks > 1 and node = hub").select("component", every.alias("block"), "node", "grams", F.lit(True).alias("asks"))
    edges = checkpointed(own.unionByName(hubs).groupBy("component", "block").applyInPandas(_links, schema))
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return edges
    joined = connected_components(edges).withColumnRenamed("component", "part")
    parts = checkpointed(large.select("component", "node", "blocks").join(joined, "node", "left")
                         .withColumn("part", F.coalesce("part", "node")))
    main = (parts.groupBy("component", "part").agg(F.count("*").alias("rows"))
            .groupBy("component").agg(F.max_by("part", F.struct("rows", "part")).alias("main")))
    apart = checkpointed(parts.join(main, "component").where("part <> main").select("component", "node", "blocks"))
    chunks = apart.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("chunks"))
    asking = (apart.join(chunks, "component").join(rows.select("node", "grams"), "node")
              .select("component", every.alias("block"), F.expr("cast(pmod(xxhash64(node, 1), chunks) as int)").alias("chunk"),
                      "node", "grams", F.lit(True).alias("asks")))
    asked = large.join(chunks, "component").select("component", "block", F.expr("explode(sequence(0, chunks - 1))").alias("chunk"),
                                                   "node", "grams", F.lit(False).alias("asks"))
    more = asking.unionByName(asked).groupBy("component", "block", "chunk").applyInPandas(_links_of_asking, schema)
    return edges.unionByName(checkpointed(more))


def _links_of_asking(group: pd.DataFrame) -> pd.DataFrame:
    """As :func:`_links`; a row that stands on both sides asks."""
    return _links(group.sort_values("asks", ascending=False, kind="stable"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of texts that link when their word shingle sets have a Jaccard similarity of 0.75 or more.

    Returns one row per input row: ``doc_id, node, n_shingles, component_id``.
    ``component_id`` is the smallest ``doc_id`` that links lead to, its own
    included.  Texts with equal shingle sets are linked.  A text that is null or
    has no word has no shingles and no links.  Null ids never name a component
    unless it has no other.  Only ``doc_id`` and ``text`` are read, so other
    columns may have any name.
    """
    docs = docs.select("doc_id", "text")
    sets = materialise(shingle_sets(docs, LOW_PERCENT), "low-shingles")
    members = sets.where("node is not null").select("doc_id", "node")
    # One row speaks for all with the same shingle set.  (Rows that repeat an id and a text only add to the counts.)
    speakers = checkpointed(members.groupBy("node").agg(F.min("doc_id").alias("doc_id")))
    same = (F.col("s.doc_id").eqNullSafe(F.col("r.doc_id"))) & (F.col("s.node") == F.col("r.node"))
    nodes = sets.alias("s").join(bounded_broadcast(speakers).alias("r"), same, "left_semi")
    wanted = checkpointed(speakers.join(_possible_rows(nodes), "node"))
    found = shingle_sets(docs.alias("d").join(bounded_broadcast(wanted).alias("r"), F.expr("d.doc_id <=> r.doc_id"), "left_semi"))
    rows = materialise(found.select("node", "n", "grams"), "whole-shingles")
    linked = connected_components(_group_links(rows, _candidate_groups(rows)))
    least = members.groupBy("node").agg(F.min("doc_id").alias("least_id")).join(linked, "node", "left").select(
        "node", "least_id", F.coalesce("component", "node").alias("component"))
    least = checkpointed(least)
    names = checkpointed(least.groupBy("component").agg(F.min("least_id").alias("component_id")))
    named = checkpointed(least.join(names, "component").select("node", "component_id"))
    alone = sets.where("node is null").select("doc_id", "node", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return sets.where("node is not null").join(named, "node").select(
        "doc_id", "node", F.col("n").alias("n_shingles"), "component_id").unionByName(alone)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest ``doc_id``.

    Columns stay as they are.  Rows that share the kept ``doc_id`` all stay, and
    so do rows without words.
    """
    dropped = bounded_broadcast(near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct())
    return docs.alias("d").join(dropped.alias("x"), F.expr("d.doc_id = x.doc_id"), "left_anti")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents"))).select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), "component_id")
