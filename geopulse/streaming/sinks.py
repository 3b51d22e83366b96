"""Sinks that merge a micro-batch into a partitioned Parquet table.

Parquet has no row-level MERGE, so a batch rewrites only the partitions it
touches: the batch is staged, the touched partitions are read (pruned by
partition value), the rows the batch replaces are dropped, the batch is added,
and the result is written back with dynamic partition overwrite.  That mode
puts new files in place of the old ones only after all rows are written, so
the partitions can be read while they are replaced.  Replaying a batch gives
the same partitions again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def merge_into_partitions(batch: DataFrame, target: str, partition_col: str, staging: str,
                          kept: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge ``batch`` into ``target``, rewriting only the partitions the batch touches.

    ``kept(current, batch)`` returns the rows of the touched partitions that
    stay; the batch's rows are added to them.  The touched partition values
    are the distinct values of one micro-batch, a small list.  The batch is
    computed once; earlier rows of its partitions are read and written once.
    """
    spark = batch.sparkSession
    # A folder of its own for this attempt: it is new, so removing it afterwards touches nothing else.
    staging = f"{staging}-{uuid.uuid4().hex[:12]}"
    batch.write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(batch.schema).parquet(staging)
    touched = [r[0] for r in staged.select(partition_col).distinct().collect()]
    if touched:
        merged = staged
        if path_exists(spark, target):
            current = spark.read.schema(batch.schema).parquet(target).where(F.col(partition_col).isin(touched))
            merged = kept(current, staged).unionByName(staged)
        (merged.hint("rebalance", partition_col)
               .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy(partition_col).parquet(target))
    remove_own_folder(spark, staging)
