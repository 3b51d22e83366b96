"""Stable record identifiers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of a file that are numbered together.
STRETCH_ROWS = 1_000_000


def with_record_id(df: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Give every row an identifier made of its content and its ordinal among identical rows.

    The set of ids depends on the rows alone, whatever files or partitions they
    lie in; identical rows get different ids and may swap them.

    Copies are numbered within a stretch of a file (or, for rows that don't
    come from files, a partition), and each stretch is offset by the copies in
    earlier ones.  A group of copies that holds a third of the rows is thus
    numbered by many tasks.
    """
    try:
        stretch = F.struct(F.col("_metadata.file_path"), F.floor(F.col("_metadata.row_index") / STRETCH_ROWS))
        df.select(stretch).schema  # resolves the metadata columns now, so a missing source shows here
    except AnalysisException:
        stretch = F.spark_partition_id()
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)
    hashed = df.select("*", digest.alias("__h"), stretch.alias("__p"))
    local = F.row_number().over(Window.partitionBy("__h", "__p").orderBy("__h"))
    counts = hashed.groupBy("__h", "__p").agg(F.count(F.lit(1)).alias("__c"))
    before = F.sum("__c").over(Window.partitionBy("__h").orderBy("__p")
                               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("__h", "__p", F.coalesce(before, F.lit(0)).alias("__off"))
    numbered = hashed.select("*", local.alias("__n")).join(offsets, ["__h", "__p"])
    ordinal = (F.col("__off") + F.col("__n")).cast("string")
    return (numbered.withColumn(id_col, F.concat_ws("-", F.col("__h"), ordinal))
                    .drop("__h", "__p", "__n", "__off"))
