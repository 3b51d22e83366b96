"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in over half the hashes of
the text's four-word shingles.  Texts link when their fingerprints differ in at
most 4 bits.  Distinct fingerprints meet through the fuzzy keys of
:mod:`.golay`; every candidate is verified, and no link is lost.

A group of many near copies shares many keys.  Its fingerprints are first linked
to the smallest and the largest one under each key, which joins most of them.
Only those that ended up apart are then compared, each with all others under the
key, in slices of bounded size.  So no key emits all its pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.llm.common import materialise
from geopulse.operators.graph import connected_components
from geopulse.llm.golay import fuzzy_keys
from geopulse.operators.joins import bounded_broadcast
from geopulse.session import ship_package, table_path

SHINGLE_WORDS = 4
SEED = 42
DIFFERING_BITS = 4
# Fingerprints under one key that one that asks is compared with at a time.
SLICE_ROWS = 2_000
# Bytes of a text whose shingles are held at a time.
CHUNK_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _hashes(words: list[bytes], width: int) -> np.ndarray:
    from xxhash import xxh64_intdigest

    line = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    return np.array([xxh64_intdigest(line[a:b - 1], SEED) for a, b in zip(ends, ends[width:])], dtype="<u8")


def shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """XXH64 of each four-word shingle of ``text``, repeats included; of all words if there are fewer."""
    words: list[bytes] = []
    at, found = 0, False
    while at < len(text):
        space = _SPACE.search(text, min(at + CHUNK_BYTES, len(text)))
        end = space.start() if space else len(text)
        words += text[at:end].lower().split()  # of bytes: ASCII letters and white space only
        at = end
        if len(words) >= SHINGLE_WORDS:
            yield _hashes(words, SHINGLE_WORDS)
            words, found = words[1 - SHINGLE_WORDS:], True
    if words and not found:
        yield _hashes(words, len(words))


def fingerprint(text: bytes) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 without words."""
    total, ones = 0, np.zeros(64, dtype=np.int64)
    for hashes in shingle_hashes(text):
        for start in range(0, len(hashes), 1 << 14):
            bits = np.unpackbits(hashes[start:start + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int32)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of each row; a null text has no words."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, "doc_id long, fingerprint long")


def _keyed(nodes: DataFrame) -> DataFrame:
    """``node, key`` for all fuzzy keys of each node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch.column("node").to_numpy()
            for start in range(0, len(node), 2_000):
                part = node[start:start + 2_000]
                row, key = fuzzy_keys(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(part[row]), pa.array(key)], names=["node", "key"])

    return nodes.mapInArrow(run, "node long, key long")


def _near(a: str, b: str) -> str:
    return f"bit_count({a} ^ {b}) <= {DIFFERING_BITS}"


def linked_fingerprints(nodes: DataFrame) -> DataFrame:
    """``(node, component)`` for the fingerprints ``node`` that link to another one; they are distinct and not null."""
    under_key = Window.partitionBy("key")
    crowded = _keyed(nodes).select("*", F.min("node").over(under_key).alias("low"), F.max("node").over(under_key).alias("high"))
    crowded = materialise(crowded.where("low < high"), "crowded-keys")
    stars = [crowded.where(f"node <> {hub} and {_near('node', hub)}").select(F.col(hub).alias("a"), F.col("node").alias("b"))
             for hub in ("low", "high")]
    first = connected_components(stars[0].unionByName(stars[1]).distinct())

    labelled = (crowded.select("key", "node").join(bounded_broadcast(first), "node", "left")
                .select("key", "node", F.coalesce("component", "node").alias("label")))
    main = (labelled.groupBy("key", "label").agg(F.count("*").alias("rows"))
            .groupBy("key").agg(F.max_by("label", F.struct("rows", "label")).alias("main"), F.count("*").alias("labels"),
                                F.ceil(F.sum("rows") / SLICE_ROWS).cast("int").alias("slices")).where("labels > 1"))
    mixed = materialise(labelled.join(main, "key"), "mixed-keys")
    asks = mixed.where("label <> main").select("key", F.explode(F.expr("sequence(0, slices - 1)")).alias("slice"),
                                               F.col("node").alias("x"), F.col("label").alias("a"))
    asked = mixed.select("key", F.expr("cast(pmod(xxhash64(node), slices) as int)").alias("slice"),
                         F.col("node").alias("y"), F.col("label").alias("b"))
    across = asks.join(asked, ["key", "slice"]).where(f"a <> b and {_near('x', 'y')}").select("a", "b").distinct()
    joined = connected_components(across).withColumnRenamed("node", "label")

    every = first.select("node", F.col("component").alias("label")).unionByName(
        joined.select(F.col("label").alias("node"), "label")).distinct()
    return (every.join(joined.withColumnRenamed("component", "further"), "label", "left")
            .select("node", F.coalesce("further", "label").alias("component")).distinct())


def simhash_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of texts whose fingerprints differ in at most 4 bits, directly or through others.

    Returns one row per input row: ``doc_id, fingerprint, component_id``.  The
    fingerprint is in hexadecimal; ``component_id`` is the smallest ``doc_id``
    that links lead to, its own included.  Texts without words, null ones too,
    have the fingerprint 0 and link like any other.  Null ids never name a
    component unless it has no other.  Repeated rows each give a row.  Only
    ``doc_id`` and ``text`` are read.
    """
    texts = materialise(fingerprints(docs), "fingerprints")
    nodes = materialise(texts.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    linked = linked_fingerprints(nodes.select("node"))
    named = nodes.join(bounded_broadcast(linked), "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = materialise(named, "named-fingerprints")
    names = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    ids = materialise(named.join(names, "component").select(F.col("node").alias("fingerprint"), "component_id"), "component-ids")
    return texts.join(bounded_broadcast(ids), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash_duplicates(spark.read.parquet(table_path(root, "documents")))
