"""Joins against lookups and key lists.

Lookups are broadcast only after their row count has been checked against a
limit; above it the join falls back to a shuffle join chosen by Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows above which a lookup is no longer broadcast.  A lookup row here is a
# short code and a label, so the limit keeps a broadcast well under 100 MB.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The count is one small job over the lookup; it proves the size bound
    instead of trusting a statistics estimate.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def keep_keys(df: DataFrame, allowed: DataFrame, key: str, allowed_key: str | None = None,
              bounded: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals a key of ``allowed`` (a left semi join; NULL keys drop).

    ``bounded=True`` says the caller already limits ``allowed`` (a top-k), so
    it is broadcast without counting it first.
    """
    right = allowed.select(F.col(allowed_key or key).alias("__key")).where(F.col("__key").isNotNull())
    right = F.broadcast(right) if bounded else bounded_broadcast(right)
    return df.join(right, df[key] == F.col("__key"), "left_semi")


def lookup(df: DataFrame, table: DataFrame, key: Column | str, table_key: str,
           values: dict[str, str], how: str = "left") -> DataFrame:
    """Attach ``values`` (``{new_name: table_column}``) of the ``table`` row whose key equals ``key``."""
    k = F.col(key) if isinstance(key, str) else key
    right = table.select(F.col(table_key).alias("__lk"), *[F.col(v).alias(n) for n, v in values.items()])
    return df.join(bounded_broadcast(right), k == F.col("__lk"), how).drop("__lk")


def describe_codes(df: DataFrame, codebook: DataFrame, columns: dict[str, str],
                   code_col: str = "code", description_col: str = "description") -> DataFrame:
    """For each ``{output: code column}`` attach the code book description; unknown codes give NULL.

    Codes are compared as strings, so ``010`` and ``10`` stay different codes.
    One broadcast of the code book serves every code column.
    """
    book = bounded_broadcast(codebook.select(F.col(code_col).alias("__code"),
                                             F.col(description_col).alias("__desc")))
    out = df
    for i, (name, col) in enumerate(columns.items()):
        b = book.select(F.col("__code").alias(f"__c{i}"), F.col("__desc").alias(name))
        out = out.join(b, out[col] == F.col(f"__c{i}"), "left").drop(f"__c{i}")
    return out


def with_country_lookup(df: DataFrame, countries: DataFrame, key: str = "country",
                        default_name: str = "Unknown Country") -> DataFrame:
    """Attach ``country_name`` (default ``Unknown Country``) and ``iso3`` (NULL when absent or ``-``)."""
    right = countries.select(F.col("fips").alias("__fips"), F.col("country_name").alias("__name"),
                             F.col("iso3").alias("__iso3"))
    out = df.join(bounded_broadcast(right), df[key] == F.col("__fips"), "left")
    return (out.withColumn("country_name", F.coalesce(F.col("__name"), F.lit(default_name)))
               .withColumn("iso3", F.when(F.col("__iso3") != F.lit("-"), F.col("__iso3")))
               .drop("__fips", "__name", "__iso3"))


def _normalised(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def series_by_name(df: DataFrame, names: DataFrame, countries: DataFrame, key: str = "country",
                   name_col: str = "name") -> DataFrame:
    """Rows of ``df`` for the countries requested by name, ignoring case and outer white space.

    Names are matched against country names only, never against codes.  The
    request (``name_col`` of ``names``) is returned as given.
    """
    lk = countries.select(_normalised(F.col("country_name")).alias("__norm"), F.col("fips").alias("__fips"))
    req = names.select(F.col(name_col).alias("name"), _normalised(F.col(name_col)).alias("__norm"))
    matched = req.join(F.broadcast(lk), "__norm").select("name", "__fips")
    return bounded_broadcast(matched).join(df, F.col("__fips") == df[key]).drop("__fips")


def keep_top_keys(df: DataFrame, key: str, k: int, ascending: bool = False) -> DataFrame:
    """Rows whose ``key`` is among its ``k`` most (or least) frequent non-NULL values.

    The top-k list is bounded by ``k``, so it is broadcast into a semi join.
    """
    from geopulse.operators.aggregate import top_k
    return keep_keys(df, top_k(df, key, k, ascending), key, bounded=True)


def keep_supported_keys(df: DataFrame, key: str, min_rows: int, keep: bool = True) -> DataFrame:
    """Rows of keys with at least ``min_rows`` rows (``keep=False``: rows of the other keys).

    The per-key counts are aggregated partially, so a hot key costs nothing
    extra; the count table has one row per key.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    ok = counts.where(F.col("__rows") >= min_rows).select(key)
    return df.join(ok, key, "left_semi" if keep else "left_anti")
