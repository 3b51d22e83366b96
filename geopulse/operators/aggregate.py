"""Grouped aggregates.

All of these are decomposable (sums, counts, extrema) so Spark aggregates
partially before the shuffle; a hot key costs one partial row per task, not
one task holding all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def weighted_mean(df: DataFrame, keys: list[str], values: dict[str, str], weight: str,
                  weight_total: str | None = None, also: list[Column] | None = None) -> DataFrame:
    """Per group, ``sum(x * w) / sum(w)`` for each ``{output: x}``; NULL (not an error) when ``sum(w)`` is 0.

    Rows must already be complete; the caller decides which NULLs drop a row.
    ``also`` holds further aggregates of the same groups.
    """
    w = F.col(weight)
    aggs = [F.try_divide(F.sum(F.col(x) * w), F.sum(w)).alias(name) for name, x in values.items()]
    if weight_total:
        aggs.append(F.sum(w).alias(weight_total))
    return df.groupBy(*keys).agg(*aggs, *(also or []))


def top_k(df: DataFrame, key: str, k: int, ascending: bool = False, count_name: str = "count",
          key_name: str | None = None) -> DataFrame:
    """The ``k`` most (or least) frequent non-NULL values of ``key``, ties broken by key ascending."""
    counts = value_counts(df.where(F.col(key).isNotNull()), key, count_name)
    order = F.col(count_name).asc() if ascending else F.col(count_name).desc()
    out = counts.orderBy(order, F.col(key).asc()).limit(k)
    return out.withColumnRenamed(key, key_name) if key_name else out


def value_counts(df: DataFrame, key: str | Column, count_name: str = "count") -> DataFrame:
    """Frequency table of ``key`` (NULL counts as its own value)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def ranked(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of a small, already limited result 1..n in ``order``.

    Only for bounded inputs such as a top-k: the window has no partition key.
    """
    return df.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*")


def rank_by_mean(df: DataFrame, key: str, value: str, k: int = 20, mean_name: str = "mean",
                 count_name: str = "rows") -> DataFrame:
    """The ``k`` keys with the highest mean ``value`` (NULL keys and values left out), ranked 1..k."""
    g = (df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
           .groupBy(key).agg(F.avg(value).alias(mean_name), F.count(F.lit(1)).alias(count_name)))
    top = g.orderBy(F.col(mean_name).desc(), F.col(key).asc()).limit(k)
    return ranked(top, [F.col(mean_name).desc(), F.col(key).asc()])


def top_per_group(df: DataFrame, group: str, value: str, count_name: str, k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The ``k`` most frequent ``value`` of each ``group``, ties by value ascending, ranked 1..k."""
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(group).orderBy(F.col(count_name).desc(), F.col(value).asc())
    return (counts.withColumn(rank_col, F.row_number().over(w))
                  .where(F.col(rank_col) <= k))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct non-NULL values of ``key``."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def column_means(df: DataFrame, cols: list[str], prefix: str = "avg_") -> DataFrame:
    """One row with the mean of the non-NULL values of each column."""
    return df.agg(*[F.avg(c).alias(prefix + c) for c in cols])
