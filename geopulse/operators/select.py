"""Projections and row filters."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, columns: dict[str, str | Column], types: dict[str, str] | None = None) -> DataFrame:
    """Select and rename columns (``{new_name: source}``); ``types`` casts leniently with ``try_cast``."""
    types = types or {}
    cols = []
    for name, src in columns.items():
        c = F.col(src) if isinstance(src, str) else src
        if name in types:
            c = c.try_cast(types[name])
        cols.append(c.alias(name))
    return df.select(*cols)


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows holding a NULL in any of ``subset`` (in any column when omitted)."""
    return df.na.drop(how="any", subset=subset)


def as_date(value: str | _dt.date) -> Column:
    return F.lit(value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value))


def after_date(df: DataFrame, date_col: str, cutoff: str | _dt.date) -> DataFrame:
    """Keep rows dated strictly after ``cutoff`` (NULL dates are dropped)."""
    return df.where(F.col(date_col) > as_date(cutoff))


def drop_polarized(df: DataFrame, polarity_col: str, limit: float = 50.0) -> DataFrame:
    """Keep rows whose polarity is strictly below ``limit``; NULL polarity is dropped too."""
    return df.where(F.col(polarity_col) < F.lit(float(limit)))


def last_days(df: DataFrame, date_col: str, as_of: str | _dt.date, n: int = 7) -> DataFrame:
    """Rows dated from ``as_of`` minus ``n - 1`` days up to ``as_of``, both included."""
    end = as_date(as_of)
    return df.where(F.col(date_col).between(F.date_sub(end, n - 1), end))


def compact_date_floor(raw_col: str, cutoff: str | _dt.date) -> Column:
    """``raw > 'yyyyMMdd'`` of the cutoff, on the raw text column.

    For valid compact dates text order is date order, so this is implied by
    ``parsed date > cutoff``; stating it on the stored column lets the Parquet
    reader skip row groups by their min/max statistics.  Malformed text that
    passes it is still dropped by the parsed-date filter.
    """
    day = cutoff if isinstance(cutoff, _dt.date) else _dt.date.fromisoformat(cutoff)
    return F.col(raw_col) > F.lit(day.strftime("%Y%m%d"))


def select_series(df: DataFrame, key: str, value: str, date_col: str | None = None,
                  on_date: str | _dt.date | None = None) -> DataFrame:
    """Rows of one key (a country), optionally on one day only."""
    out = df.where(F.col(key) == F.lit(value))
    return out.where(F.col(date_col) == as_date(on_date)) if on_date is not None else out
