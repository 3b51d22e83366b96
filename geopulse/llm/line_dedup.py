"""Remove passages that repeat earlier text, by winnowing over line hashes.

A window is the shortest run of consecutive lines with ``MIN_WORDS`` words that
begins at a given line, or that ends there.  Every window selects its line with
the smallest hash as a fingerprint.  The choice depends on nothing but the
window's own lines, so two texts that share a run of ``MIN_WORDS`` words are
sure to share a fingerprint.  Fingerprints found at one place only are left out.
From the others the match is extended both ways, to the ends of each window that
selected them: a passage is repeated if the same lines surround the fingerprint
at an earlier place.  Windows that touch or overlap extend it further, line by
line, until the texts differ.  Passages are compared by 128-bit digests of their
text, not by the hashes that select fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.llm.common import ASCII_SPACE, SPACE_RUN, checkpointed, let, materialise
from geopulse.operators.joins import bounded_broadcast
from geopulse.session import table_path

MIN_WORDS = 50


def _lines(text: Column) -> Column:
    """``(i, t)`` of each line with a word: its number and its text without outer white space."""
    return F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line, i: F.struct(
        i.alias("i"), F.btrim(line, F.lit(ASCII_SPACE)).alias("t"))), lambda x: x["t"] != "")


def _windows(lines: Column, min_words: int) -> Column:
    """``(first, last)`` of the shortest window from each line and of the shortest one up to each line, as one long.

    Each line is written down once per word, so the window of any word ends
    ``min_words`` words on.  A line alone needs no more than ``min_words`` words.
    """
    owners = F.flatten(F.transform(lines, lambda x, k: F.array_repeat(k, F.least(F.size(F.split(x["t"], SPACE_RUN)), F.lit(min_words)))))

    def bounds(owner: Column) -> Column:
        def window(first: Column, word: Column) -> Column:
            last = F.get(owner, word + (min_words - 1))
            begins = ~F.get(owner, word - 1).eqNullSafe(first)
            ends = ~F.get(owner, word + min_words).eqNullSafe(last)
            return F.when(last.isNotNull() & (begins | ends), F.shiftleft(first.cast("long"), 32) + last)
        return F.array_compact(F.array_distinct(F.transform(owner, window)))

    return let(owners, bounds)


def _fingerprints(lines: Column, min_words: int) -> Column:
    """``(mark, at, first, last, passage)`` of each window: the smallest line hash, its line, the ends, and the text's digest."""
    def chosen(texts: Column, marks: Column, first: Column, last: Column) -> Column:
        return let(F.array_min(F.slice(marks, first + 1, last - first + 1)), lambda least: F.struct(
            least["mark"].alias("mark"), least["at"].alias("at"), first.alias("first"), last.alias("last"),
            F.unhex(F.md5(F.array_join(F.slice(texts, first + 1, last - first + 1), "\n"))).alias("passage")))

    return let(F.transform(lines, lambda x: x["t"]), lambda texts: let(
        F.transform(texts, lambda t, k: F.struct(F.xxhash64(t).alias("mark"), k.alias("at"))), lambda marks: F.transform(
            _windows(lines, min_words), lambda b: chosen(
                texts, marks, F.shiftright(b, 32).cast("int"), b.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")))))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of lines to delete: ``doc_key, first, last``, counted among the lines that hold a word."""
    places = materialise(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), F.explode(let(
        _lines(F.col("text")), lambda lines: _fingerprints(lines, min_words))).alias("c")).select("doc_id", "doc_key", "c.*"), "fingerprints")
    spot = F.struct("doc_id", "doc_key", "at")
    shared = checkpointed(places.groupBy("mark").agg(F.min(spot).alias("earliest"), F.max(spot).alias("latest"))
                          .where("earliest < latest").select("mark"))
    matches = places.join(bounded_broadcast(shared), "mark", "left_semi").select(
        "doc_key", "first", "last", "passage", F.struct("doc_id", "doc_key", "first").alias("place"))
    earliest = checkpointed(matches.groupBy("passage").agg(F.min("place").alias("earliest"), F.max("place").alias("latest"))
                            .where("earliest < latest").select("passage", "earliest"))
    again = matches.join(earliest, "passage").where("place > earliest").groupBy("doc_key", "first").agg(F.max("last").alias("last"))
    # Windows that touch or overlap make one run.
    order = Window.partitionBy("doc_key").orderBy("first")
    apart = F.col("first") > F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)) + 1
    return (again.withColumn("apart", F.when(apart, 1).otherwise(0)).withColumn("run", F.sum("apart").over(order))
            .groupBy("doc_key", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).select("doc_key", "first", "last"))


def drop_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete from each text the passages that stand in an earlier text, or earlier in itself.

    Earlier means a smaller ``doc_id``; null ids come first.  A passage may
    overlap its earlier place: of one line many times over, the first one stays.
    Returns ``row``
    (the whole input row), ``text`` without the deleted lines and
    ``n_deleted``.  Rows equal in id and text count as one document and keep the
    same lines.  A null text stays null.
    """
    runs = repeated_runs(docs.select("doc_id", "text"), min_words).groupBy("doc_key").agg(
        F.collect_list(F.struct("first", "last")).alias("runs"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc_key")).join(runs, "doc_key", "left")
    # Runs count lines with a word; their numbers among all lines say which to leave out.
    gone = let(F.transform(_lines(F.col("row.text")), lambda x: x["i"]), lambda number: F.flatten(F.transform(
        F.col("runs"), lambda r: F.slice(number, r["first"] + 1, r["last"] - r["first"] + 1))))
    cut = let(gone, lambda out: let(F.split("row.text", "\n"), lambda lines: F.array_join(F.array_except(
        F.transform(lines, lambda x, i: F.struct(i.alias("i"), x.alias("x"))),
        F.transform(out, lambda i: F.struct(i.alias("i"), F.get(lines, i).alias("x")))).getField("x"), "\n")))
    return rows.select("row", F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(cut).alias("text"),
                       F.coalesce(F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1), F.lit(0)).alias("n_deleted"))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without passages that stood in an earlier document."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return drop_repeated_runs(docs).select("row.doc_id", "text", "n_deleted")
