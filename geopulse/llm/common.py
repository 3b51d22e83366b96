"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.session import run_dir, shared_dir

# Words are runs of anything but ASCII white space.
ASCII_SPACE = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    Spark inlines a projected column into every expression that uses it, also
    into lambdas that run once per array element.  A lambda variable is bound
    to a computed value instead, so an array can be indexed inside a lambda
    without being rebuilt for each element.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(ASCII_SPACE))
    return let(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>"))
               .otherwise(F.split(t, SPACE_RUN)))


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the written table.

    This cuts the lineage: later steps read the table, whichever executors are lost.
    """
    path = f"{run_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
