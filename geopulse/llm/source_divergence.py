"""Which sources of a language write alike, and which terms set a source apart.

Every source's word use is compared with that of each other source of its
language and with the language as a whole.  Shares are integers in billionths,
so the result is exact and the same however the rows are spread.

Terms are counted in numpy on packed integers (see :mod:`.term_counts`), Spark
adds the counts up.  Pairs of sources are compared in blocks of terms; each
task returns one sum per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.llm.common import materialise
from geopulse.llm.term_counts import count_terms, term_array, text_blocks
from geopulse.operators.joins import bounded_broadcast
from geopulse.session import ship_package, table_path

# A language keeps the terms that occur in at least so many of its documents.
LEAST_DOCUMENTS = 10
# Terms reported per source.
TOP_TERMS = 10
# Bytes of text, and rows, that are counted at a time; their groups are numbered in 16 bits.
BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 50_000
# Counts, and sources on one side, that one task compares; more take several tasks.
TASK_COUNTS = 100_000
TASK_SOURCES = 1_000
_CELLS = 1 << 20


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for begin in range(0, whole.num_rows, BLOCK_ROWS):
            batch = whole.slice(begin, BLOCK_ROWS)
            for a, b, data, bounds in text_blocks(batch.column("text"), BLOCK_BYTES):
                part = batch.slice(a, b - a)
                lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
                pair = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
                known, groups = np.unique(pair, return_inverse=True)
                data, found = count_terms(data, bounds, groups)
                for runs in found:
                    of = known[runs.group]
                    yield pa.RecordBatch.from_arrays([
                        lang.dictionary.take(pa.array(of // len(source.dictionary))),
                        source.dictionary.take(pa.array(of % len(source.dictionary))),
                        term_array(data, runs), pa.array(runs.count, pa.int64()), pa.array(runs.texts, pa.int64()),
                    ], names=["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term and the documents that hold it."""
    ship_package(docs.sparkSession)
    blank = [F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counted = docs.select(*blank).mapInArrow(_count_blocks, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> Column:
    """Smoothed share of a term in billionths, exact for counts of any size."""
    return F.expr(f"1 + (cast({count} + 2 as decimal(19, 0)) * cast(1000000000 as decimal(10, 0))) div ({total} + 2 * terms)")


def _pair_sums(key: tuple, counts: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between a block of sources and all later ones, over one slot of terms."""
    sources = sources.sort_values("no")
    rest, names = sources["rest"].to_numpy(), sources["source"].to_numpy()
    n, blocks = len(sources), int(sources["blocks"].iloc[0])
    first, last = n * key[2] // blocks, n * (key[2] + 1) // blocks
    total = np.zeros((last - first, n), dtype=np.int64)
    term, _ = pd.factorize(counts["term"])
    order = np.argsort(term, kind="stable")
    term, no, p = term[order], counts["no"].to_numpy()[order], counts["p"].to_numpy()[order]
    step = max(1, _CELLS // max(n, 1))
    for start in range(0, int(term[-1]) + 1 if len(term) else 0, step):
        a, b = np.searchsorted(term, [start, start + step])
        shares = np.tile(rest[:, None], min(step, int(term[-1]) + 1 - start))
        shares[no[a:b], term[a:b] - start] = p[a:b]
        for i in range(first, last):
            gap, both = shares[i + 1:] - shares[i], shares[i + 1:] + shares[i]
            total[i - first, i + 1:] += (gap * gap // both).sum(axis=1)
    i, j = np.nonzero(np.arange(n)[None, :] > np.arange(first, last)[:, None])
    return pd.DataFrame({"lang": key[0], "source": names[i + first], "item": names[j], "value": total[i, j]})


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the word use of all sources of each language: ``lang, source, part, item, value, rank``.

    A term's share in a source is ``p = 1 + floor(10^9 (count + 2) / (N + 2 V))``
    with the source's ``N`` occurrences of the language's ``V`` kept terms; two
    shares differ by ``floor((p - q)^2 / (p + q))``.  Rows of part ``pair`` sum
    this over all kept terms for every other source of the language.  Rows of
    part ``term`` hold the ``top_terms`` terms that a source uses most beyond
    the language's own share.  Ranks start at 1 by falling value, ties by item.

    Null texts, languages and sources count as empty.  A source without terms
    still gets its pairs; a language without kept terms gives pairs of value 0.
    Repeated rows count each time.  An empty table gives no rows.  Only ``text``,
    ``lang`` and ``source`` are read.  A language's pairs are its sources
    squared, and so is the result.
    """
    counts = materialise(term_counts(docs), "term-counts")
    vocabulary = materialise(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"))
                             .where(F.col("docs") >= least_documents).drop("docs"), "vocabulary")
    kept = materialise(counts.drop("docs").join(bounded_broadcast(vocabulary), ["lang", "term"]), "kept-counts")

    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    rows = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("rows"))
    groups = (docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
              .join(langs, "lang", "left").join(rows, ["lang", "source"], "left")
              .na.fill(0, ["terms", "lang_total", "total", "rows"]))
    by_lang = Window.partitionBy("lang")
    groups = materialise(groups.select(
        "lang", "source", "terms", "lang_total", "total",
        (F.row_number().over(by_lang.orderBy("source")) - 1).alias("no"),
        F.when(F.col("terms") > 0, _share("0", "total")).otherwise(0).alias("rest"),
        F.greatest(F.lit(1), F.ceil(F.sum("rows").over(by_lang) / TASK_COUNTS)).cast("int").alias("slots"),
        F.ceil(F.count("*").over(by_lang) / TASK_SOURCES).cast("int").alias("blocks")), "groups")
    shares = kept.join(bounded_broadcast(groups), ["lang", "source"]).withColumn("p", _share("n", "total"))

    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    left = shares.select("lang", F.expr("cast(pmod(xxhash64(term), slots) as int)").alias("slot"), every_block, "term", "no", "p")
    right = (groups.withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
             .select("lang", "slot", every_block, "source", "no", "rest", "blocks")
             .toDF("lang", "slot", "block", "source", "no", "rest", "blocks"))  # columns of their own, as both sides stem from groups
    key = ["lang", "slot", "block"]
    sums = (left.groupBy(*key).cogroup(right.groupBy(*key))
            .applyInPandas(_pair_sums, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    sums = materialise(sums, "pair-sums")
    pairs = sums.unionByName(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))

    terms = (shares.withColumn("q", _share("in_lang", "lang_total")).where("p > q")
             .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")),
              terms.withColumn("rank", rank).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))]
    return ranked[0].unionByName(ranked[1]).select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Source and term divergence over all documents."""
    return source_divergence(spark.read.parquet(table_path(root, "documents")))
