"""Readers and writers for the Parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per table: the raw feeds
(``news_events``, ``news_docs``), the landed archives (``feed_archives``), the
publisher's file list (``feed_files``) and two lookups (``country_codes``,
``event_codes``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geopulse.schemas import DOCUMENT_COLUMNS, EVENT_COLUMNS
from geopulse.session import table_path


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               schema: StructType | None = None, merge_schema: bool = False) -> DataFrame:
    """Read table ``name`` of the folder ``root`` (Parquet unless ``fmt`` says otherwise).

    ``merge_schema`` unions the columns of files written with different
    schemas (a feature table whose columns changed between runs).
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    path = table_path(root, name) if fmt == "parquet" else f"{root.rstrip('/')}/{name}"
    return reader.load(path)


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """The raw event lines, 58 columns in feed order."""
    return read_table(spark, root, "news_events").select(*EVENT_COLUMNS)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The raw document lines, 11 columns in feed order."""
    return read_table(spark, root, "news_docs").select(*DOCUMENT_COLUMNS)


def read_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """FIPS code lookup: ``fips``, ``iso3`` (``-`` when none) and ``country_name``."""
    return read_table(spark, root, "country_codes").select("fips", "iso3", "country_name")


def read_event_codes(spark: SparkSession, root: str) -> DataFrame:
    """Event code book: ``code`` (leading zeros kept) and ``description``."""
    return read_table(spark, root, "event_codes").select("code", "description")


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Write ``df`` as a table at ``path``, optionally partitioned by columns.

    A partitioned write first rebalances rows by the partition columns:
    rows of one partition value meet in one task (one file per value), and
    adaptive execution splits a hot value across several tasks and merges
    small ones, so a day holding a third of the rows does not become one
    straggler task and tiny days do not become tiny files.
    """
    out = df.hint("rebalance", *partition_by) if partition_by else df
    writer = out.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
