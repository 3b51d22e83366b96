"""Calendar fields and their cyclical encodings.

Two weekday conventions are in use: Monday = 0 (stability model) and
Sunday = 1 (tone model).  Cyclical pairs map a field onto the unit circle so
that, for example, December sits next to January.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Periods of the cyclical encodings: day of month, ISO week, month, calendar year, weekday.
CYCLE_PERIODS = {"day": 31, "week": 52, "month": 12, "year": 10, "weekday": 7}

CYCLICAL_COLUMNS = [f"{name}_{fn}" for name in CYCLE_PERIODS for fn in ("sin", "cos")]

_TWO_PI = 2.0 * math.pi


def weekday(date: Column, convention: str = "mon0") -> Column:
    """Weekday number: ``mon0`` gives Monday 0 .. Sunday 6, ``sun1`` Sunday 1 .. Saturday 7."""
    if convention == "mon0":
        return F.weekday(date)
    if convention == "sun1":
        return F.dayofweek(date)
    raise ValueError(f"unknown weekday convention {convention!r}")


def calendar_fields(date: Column, convention: str = "mon0") -> dict[str, Column]:
    """Day of month, ISO week, month, calendar year and weekday of ``date``."""
    return {
        "day": F.dayofmonth(date),
        "week": F.weekofyear(date),
        "month": F.month(date),
        "year": F.year(date),
        "weekday": weekday(date, convention),
    }


def cyclical(value: Column, period: float) -> tuple[Column, Column]:
    """sin and cos of 2*pi*value/period."""
    angle = F.lit(_TWO_PI) * value.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def cyclical_columns(date: Column, convention: str = "mon0") -> list[Column]:
    """The ten cyclical features of ``date``, named as in ``CYCLICAL_COLUMNS``."""
    fields = calendar_fields(date, convention)
    out = []
    for name, period in CYCLE_PERIODS.items():
        s, c = cyclical(fields[name], period)
        out += [s.alias(f"{name}_sin"), c.alias(f"{name}_cos")]
    return out


def with_calendar(df: DataFrame, date_col: str, convention: str = "mon0") -> DataFrame:
    """Append the calendar fields of ``date_col``."""
    fields = calendar_fields(F.col(date_col), convention)
    return df.select("*", *[c.alias(n) for n, c in fields.items()])


def with_cyclical(df: DataFrame, date_col: str, convention: str = "mon0") -> DataFrame:
    """Append the ten cyclical features of ``date_col``."""
    return df.select("*", *cyclical_columns(F.col(date_col), convention))
