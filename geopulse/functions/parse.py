"""Parsers for the packed text fields of the news feeds.

Every parser is lenient: malformed input yields NULL rather than an error, so
a single bad line cannot stop a job running under ANSI mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


_DIGIT_PATTERNS = {"yyyyMMdd": "^[0-9]{8}$", "yyyyMM": "^[0-9]{6}$"}


def parse_date(col: ColumnOrName, fmt: str = "yyyyMMdd") -> Column:
    """Parse a compact date; anything that is not a real calendar date gives NULL.

    For the all-digit formats the text must be exactly that many digits, so
    ``2024xx01``, an empty string or month 13 all become NULL.
    """
    c = _c(col)
    parsed = F.call_function("try_to_date", c, F.lit(fmt))
    guard = _DIGIT_PATTERNS.get(fmt)
    if guard is None:
        return parsed
    return F.when(c.rlike(guard), parsed)


def split_list(col: ColumnOrName, sep: str) -> Column:
    """Split a packed list on ``sep`` and drop empty pieces (a trailing separator adds nothing)."""
    return F.array_remove(F.split(_c(col), re.escape(sep)), "")


def field(col: ColumnOrName, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) ``sep``-separated field, NULL when absent."""
    return F.get(F.split(_c(col), re.escape(sep)), index)


def primary_country(locations: ColumnOrName) -> Column:
    """Country code of a document's first location: the third ``#`` field."""
    return field(locations, "#", 2)


def tone_field(tone: ColumnOrName, index: int) -> Column:
    """A numeric comma field of a document's tone record as a double (NULL if unparsable)."""
    return field(tone, ",", index).try_cast("double")


def tone_average(tone: ColumnOrName) -> Column:
    return tone_field(tone, 0)


def tone_positive(tone: ColumnOrName) -> Column:
    return tone_field(tone, 1)


def tone_negative(tone: ColumnOrName) -> Column:
    return tone_field(tone, 2)


def tone_polarity(tone: ColumnOrName) -> Column:
    return tone_field(tone, 3)


def event_ids(col: ColumnOrName) -> Column:
    """Linked event ids: comma list, empty pieces dropped, each read as bigint."""
    return F.transform(split_list(col, ","), lambda x: x.try_cast("bigint"))
