"""Run a Python function once per key, in parallel, isolating failures.

Rows are shuffled by key and each key's rows reach one call as a pandas
DataFrame.  A key whose function raises gets one report row with status
``failed: ...`` and every other key carries on.
"""

from __future__ import annotations

import traceback
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from geopulse.session import ship_package

STATUS = "status"


def for_each_key(df: DataFrame, key: str | list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to each key's rows; ``schema`` must include the key columns and ``status``.

    ``fn`` returns rows whose ``status`` is ``ok`` (results) or a skip
    reason; an exception becomes a single ``failed`` row for that key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ship_package(df.sparkSession)
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = out_schema.fieldNames()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        try:
            res = fn(pdf)
        except Exception as ex:  # one bad key must not stop the others
            row = {n: None for n in names}
            for k in keys:
                row[k] = pdf[k].iloc[0]
            row[STATUS] = "failed: " + "".join(traceback.format_exception_only(type(ex), ex)).strip()[:500]
            return pd.DataFrame([row], columns=names)
        return res.reindex(columns=names)

    return spread_by_key(df, keys).groupBy(*keys).applyInPandas(run, out_schema)


def spread_by_key(df: DataFrame, keys: list[str], per_core: int = 4) -> DataFrame:
    """Range-partition ``df`` by ``keys`` into a fixed number of partitions before a grouped fit.

    Grouped fits move little data but do a lot of work per key; left to
    itself, adaptive execution would coalesce such a small shuffle into very
    few tasks and run the keys one after another.  An explicit partition
    count is kept as is.  The count is the number of distinct keys, capped at
    ``per_core`` partitions per core of the application; range boundaries
    (unlike hashing) give each partition about the same number of keys.
    """
    cap = max(1, df.sparkSession.sparkContext.defaultParallelism * per_core)
    n_keys = df.select(*keys).distinct().limit(cap).count()
    return df.repartitionByRange(max(1, min(n_keys, cap)), *keys)


def report_row(pdf: pd.DataFrame, keys: list[str], names: list[str], status: str) -> pd.DataFrame:
    row = {n: None for n in names}
    for k in keys:
        row[k] = pdf[k].iloc[0]
    row[STATUS] = status
    return pd.DataFrame([row], columns=names)
