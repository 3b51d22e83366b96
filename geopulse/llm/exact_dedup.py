"""Exact duplicates by two passes over a Bloom filter.

The first pass sends every text's hash to a few bits of a filter and keeps the
bits that were hit twice or more.  A text whose bits are all among them is
possibly repeated; every other text is certainly unique.  The second pass
shuffles only the possibly repeated rows and compares them by SHA-256; the rest
pass straight through.

The filter has a fixed size, so it can be broadcast whatever the corpus.  A
fuller filter only lets more unique rows into the shuffle; the result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.common import checkpointed
from geopulse.session import table_path

# Spark's bitmaps hold 32,768 bits (4 KB); 8,192 of them make a filter of 32 MB.
BITMAP_BITS = 32_768
FILTER_BITMAPS = 8_192


def _text_sha(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _bits(text: Column, bitmaps: int) -> tuple[Column, list[Column]]:
    """The bitmap that a text belongs to, and its two bits there."""
    h = F.xxhash64(F.coalesce(text, F.lit("")))
    return F.pmod(h, F.lit(bitmaps)), [F.shiftrightunsigned(h, n).bitwiseAND(BITMAP_BITS - 1) for n in (34, 49)]


def repeat_filter(texts: DataFrame, text_col: str = "text", bitmaps: int = FILTER_BITMAPS) -> DataFrame:
    """First pass: the bits that two or more rows hit, as ``(bitmap_no, bits)``.

    Only bit positions are shuffled, counted in each task first.
    """
    bitmap_no, bits = _bits(F.col(text_col), bitmaps)
    return (texts.select(bitmap_no.alias("bitmap_no"), F.explode(F.array(*bits)).alias("bit"))
            .groupBy("bitmap_no", "bit").agg(F.count("*").alias("hits")).where("hits > 1")
            .groupBy("bitmap_no").agg(F.bitmap_construct_agg("bit").alias("bits")))


def _possibly_repeated(text: Column, bits: Column, bitmaps: int) -> Column:
    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring(bits, (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        return F.call_function("getbit", byte, bit.bitwiseAND(7).cast("int")) == 1

    first, second = _bits(text, bitmaps)[1]
    return bits.isNotNull() & is_set(first) & is_set(second)


def exact_copies(docs: DataFrame, bitmaps: int = FILTER_BITMAPS) -> DataFrame:
    """Find texts that are identical in every character.

    Returns one row per input row: ``row`` (the whole input row), ``text_sha256``,
    ``group_size`` and ``keep_id``, the largest ``doc_id`` of the group, whose row
    stays.  A null text counts as an empty one.  A group whose ids are all null
    has a null ``keep_id``.  An empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("row"), docs["doc_id"].alias("id"), docs["text"].alias("text"))
    repeats = F.broadcast(checkpointed(repeat_filter(docs, bitmaps=bitmaps)))
    marked = (rows.withColumn("bitmap_no", _bits(F.col("text"), bitmaps)[0]).join(repeats, "bitmap_no", "left")
              .withColumn("maybe", _possibly_repeated(F.col("text"), F.col("bits"), bitmaps)))
    once = marked.where("not maybe").select("row", _text_sha(F.col("text")).alias("text_sha256"),
                                            F.lit(1).cast("long").alias("group_size"), F.col("id").alias("keep_id"))
    again = marked.where("maybe").select("row", _text_sha(F.col("text")).alias("text_sha256"), "id")
    # One row per text, counted in each task first.  As a written table it meets the rows in a plain
    # shuffle join, which adaptive execution splits where one text holds very many rows.
    groups = checkpointed(again.groupBy("text_sha256").agg(F.count("*").alias("group_size"), F.max("id").alias("keep_id")))
    return once.unionByName(again.join(groups, "text_sha256").select("row", "text_sha256", "group_size", "keep_id"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each distinct text, the one with the largest ``doc_id``.

    All columns stay as they are.  Where the largest id itself is repeated, one of
    its rows stays.
    """
    found = exact_copies(docs).where("row.doc_id <=> keep_id")
    single = found.where("group_size = 1")
    repeated = found.where("group_size > 1").dropDuplicates(["text_sha256"])
    return single.unionByName(repeated).select("row.*")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For each document the copy that stays: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return exact_copies(docs).select("row.doc_id", "keep_id", "group_size",
                                     F.expr("row.doc_id <=> keep_id").alias("kept"), "text_sha256")
