"""Readers for raw feed files: tab-separated lines, typed by position or by header name.

Spark reads the files as lines, so a large file is shared out over many tasks.
Lines end at a line feed and fields at a tab; quotes mean nothing.  An empty
field, a missing one and one that does not convert are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from geopulse.operators.joins import bounded_broadcast
from geopulse.schemas import DOCUMENT_FIELDS, EVENT_FIELDS


def _typed(field: Column, dtype: DataType) -> Column:
    value = F.when(field != F.lit(""), field)
    return value if dtype.typeName() == "string" else value.try_cast(dtype)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(
        "value", F.split("value", "\t", -1).alias("fields"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("member"), (F.col("_metadata.file_block_start") == 0).alias("in_first_block"))


def read_events_tsv(spark: SparkSession, path: str, with_member: bool = False) -> DataFrame:
    """Headerless event files: the 58 columns by position, and ``member``, the file's name, if asked for."""
    return _lines(spark, path).select(
        *[_typed(F.get("fields", F.lit(i)), dtype).alias(name) for i, (name, dtype) in enumerate(EVENT_FIELDS)],
        *(["member"] if with_member else []))


def read_documents_tsv(spark: SparkSession, path: str, with_member: bool = False) -> DataFrame:
    """Document files with a header: columns by name, and ``member``, the file's name, if asked for.

    The first line of each file is its header, whatever columns it names.  So
    files may order their columns differently, leave some out or have others.
    """
    lines = _lines(spark, path)
    # Row numbers rise within a block; the file's first line is the first one of its first block.
    headers = (lines.where("in_first_block").withColumn("row", F.monotonically_increasing_id())
               .groupBy("path").agg(F.min_by("value", "row").alias("header")))
    named = (lines.join(bounded_broadcast(headers), "path").where("value <> header")
             .withColumn("header", F.split("header", "\t", -1)))
    columns = []
    for name, dtype in DOCUMENT_FIELDS:
        at = F.array_position("header", name).cast("int")
        columns.append(_typed(F.when(at > 0, F.get("fields", at - 1)), dtype).alias(name))
    return named.select(*columns, *(["member"] if with_member else []))
