"""Connected components of an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.session import shared_dir, ship_package

# Edges (16 bytes each, counted twice) up to which one task finds all components; more are contracted first.
ONE_TASK_EDGES = 1_000_000


def _kept(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of all edges of one task; each root is hung below the smallest root that it meets."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    a, b = (np.concatenate([x.column(c).to_numpy() for x in held]) for c in ("a", "b"))
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[:len(a)], place[len(a):]
    root = np.arange(len(nodes))
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            break
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(root, root[root]):
            root = root[root]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], names=["node", "component"])


def connected_components(edges: DataFrame, one_task_edges: int = ONE_TASK_EDGES) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` ``(a, b)``; a component is named by its smallest node.

    Nodes are 64-bit integers.  A table of few edges, by count, is solved in one
    task.  A larger one is first contracted: each node merges into the first of
    itself and its neighbours in an order shuffled anew for every step, and only edges
    between merged nodes go on.  Each step leaves a fraction of the nodes, so
    all steps together cost little more than the first.  They are joins and
    sums over the edge table; nothing is gathered on the driver.
    """
    links = _kept(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .where("a <> b").distinct())
    merged = []
    while links.count() > 2 * one_task_edges:
        a, b = (F.struct(F.xxhash64(F.lit(len(merged)), c).alias("place"), F.col(c).alias("node")) for c in ("a", "b"))
        first = links.groupBy("a").agg(F.min(b).alias("near")).select(F.col("a").alias("node"), F.least(a, "near")["node"].alias("into"))
        merged.append(_kept(first))
        left, right = (merged[-1].select(F.col("node").alias(c), F.col("into").alias(f"{c}_into")) for c in ("a", "b"))
        links = _kept(links.join(left, "a").join(right, "b").where("a_into <> b_into")
                      .select(F.col("a_into").alias("a"), F.col("b_into").alias("b")).distinct())
    ship_package(edges.sparkSession)
    found = _kept(links.where("a < b").coalesce(1).mapInArrow(_components, "node long, component long"))
    if not merged:
        return found
    for step in reversed(merged):
        found = step.join(found.withColumnRenamed("node", "into"), "into", "left").select(
            "node", F.coalesce("component", "into").alias("component"))
    found = _kept(found)
    names = found.groupBy("component").agg(F.min("node").alias("least"))
    return _kept(found.join(names, "component").select("node", F.col("least").alias("component")))
