"""Window operators over keyed daily series.

A series is one row per (key, date).  Every window is partitioned by the key,
so a country's series is ordered inside one task; a series holds one row per
day, which keeps each partition small at any input size.  Offsets count rows,
not days: gaps are never filled.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(key: str, order: str) -> Window:
    return Window.partitionBy(key).orderBy(order)


def lag(col: str, k: int, key: str, order: str) -> Column:
    return F.lag(col, k).over(series_window(key, order))


def rolling_mean(col: str, key: str, order: str, n: int = 7, require_all: bool = True) -> Column:
    """Mean of the current row and the ``n - 1`` before it.

    With ``require_all`` the value is NULL unless all ``n`` rows exist and are
    non-NULL; otherwise it averages the non-NULL values present.
    """
    w = series_window(key, order).rowsBetween(-(n - 1), 0)
    mean = F.avg(col).over(w)
    return F.when(F.count(col).over(w) == n, mean) if require_all else mean


def backfill(col: str, key: str, order: str) -> Column:
    """Replace a NULL with the next non-NULL value later in the series."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(col, ignorenulls=True).over(w)


def with_position(df: DataFrame, key: str, order: str, pos: str = "position", size: str = "n") -> DataFrame:
    """Add the 1-based position of each row in its series and the series length."""
    return df.select("*", F.row_number().over(series_window(key, order)).alias(pos),
                     F.count(F.lit(1)).over(Window.partitionBy(key)).alias(size))


def time_split(df: DataFrame, key: str, order: str, test_fraction: float = 0.2, part: str = "part") -> DataFrame:
    """Mark the last ``ceil(test_fraction * n)`` rows of each series ``test``, the rest ``train``."""
    p = with_position(df, key, order, "__pos", "__n")
    n_test = F.ceil(F.col("__n") * F.lit(test_fraction))
    return (p.withColumn(part, F.when(F.col("__pos") > F.col("__n") - n_test, "test").otherwise("train"))
             .drop("__pos", "__n"))


def uniform(cols: list[str], seed: int) -> Column:
    """A deterministic number in [0, 1) from the row's values and the seed.

    Built from an MD5 digest, so it depends only on the values, not on
    partitioning or row order.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 12), 16, 10).cast("double") / F.lit(float(16 ** 12))


def random_split(df: DataFrame, id_cols: list[str], train_fraction: float = 0.8, seed: int = 42,
                 part: str = "part") -> DataFrame:
    """Mark each row ``train`` with probability ``train_fraction``, else ``test``, reproducibly."""
    return df.withColumn(part, F.when(uniform(id_cols, seed) < F.lit(train_fraction), "train").otherwise("test"))


def ordered_slice(df: DataFrame, key: str, order: str, start: int = -30, length: int = 30,
                  pos: str = "position") -> DataFrame:
    """Rows at positions ``s <= p < s + length`` of each series.

    ``s`` is ``start`` when positive, else counted from the end (-1 is the
    last row), clipped to 1.
    """
    p = with_position(df, key, order, pos, "__n")
    s = F.lit(start) if start > 0 else F.greatest(F.lit(1), F.col("__n") + F.lit(start + 1))
    return p.where((F.col(pos) >= s) & (F.col(pos) < s + F.lit(length))).drop("__n")


def future_dates(df: DataFrame, key: str, date: str, horizon: int = 30) -> DataFrame:
    """The ``horizon`` days after each key's own last date: ``key``, ``horizon``, ``date``."""
    last = df.groupBy(key).agg(F.max(date).alias("__last"))
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    return (last.select(key, "__last", h)
                .select(key, F.col("horizon").cast("int"), F.date_add("__last", F.col("horizon")).alias(date)))


def tail_stats(df: DataFrame, key: str, order: str, value: str, sizes: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Per key: last date, value on it, and means of the non-NULL values of the last rows."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    ranked = df.select(key, order, value, F.row_number().over(w).alias("__rk"))
    aggs = [F.max(order).alias("last_date"),
            F.max_by(value, F.col(order)).alias("last_value")]
    aggs += [F.avg(F.when(F.col("__rk") <= n, F.col(value))).alias(f"mean{n}") for n in sizes]
    return ranked.groupBy(key).agg(*aggs)


def log_difference(df: DataFrame, key: str, order: str, value: str, offset: float = 0.0) -> DataFrame:
    """Log levels, their differences and the levels rebuilt from the differences.

    ``lx = ln(x + offset)`` when positive, else NULL; ``d = lx - previous lx``;
    ``level = exp(first lx + running sum of d)`` with a NULL difference
    counting as 0.
    """
    w = series_window(key, order)
    shifted = F.col(value) + F.lit(offset)
    lx = F.when(shifted > 0, F.log(shifted))
    out = df.select(key, order, F.col(value).alias("x"), lx.alias("lx"))
    out = out.withColumn("d", F.col("lx") - F.lag("lx", 1).over(w))
    running = F.sum(F.coalesce(F.col("d"), F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first("lx").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return out.withColumn("level", F.exp(first + running) - F.lit(offset) if offset else F.exp(first + running))


def first_per_day(df: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """One row per group holding the first non-NULL value of each column by ``order``."""
    aggs = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in columns]
    return df.groupBy(*keys).agg(*aggs)




def with_lags(df: DataFrame, key: str, order: str, offsets: dict[str, list[int]]) -> DataFrame:
    """Append ``<col>_lag<k>`` for every column and offset (rows, not days, before)."""
    return df.select("*", *[lag(c, k, key, order).alias(f"{c}_lag{k}") for c, ks in offsets.items() for k in ks])
