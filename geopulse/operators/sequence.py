"""Lags, rolling means and positions over very long ordered sequences, safe against hot keys.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task.  For a per-day series that is harmless, but ordered *event-level*
features (one country may hold a third of all events) would make that key a
single straggler task.  Here the rows are range-partitioned on
(key, order..., tiebreak), so a hot key is spread over many balanced
partitions.  Each partition then needs only a short halo: the last
``reach`` rows before it, and how many rows of each key came before it.
Both are tiny (a few rows and counts per partition) and are computed from a
reliable checkpoint of the sorted layout, so the second pass sees exactly
the same partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.session import shared_dir, ship_package


def ordered_features(df: DataFrame, key: str, order: list[str], lags: dict[str, list[int]],
                     rolls: dict[str, int], partitions: int | None = None) -> DataFrame:
    """Add ``<col>_lag<k>``, ``<col>_roll<n>`` (all n rows needed) and ``__pos``/``__n`` per key.

    Semantics equal ``lag``/``avg`` over ``Window.partitionBy(key).orderBy(order)``
    with a ``rowsBetween(-(n-1), 0)`` frame, plus each row's 1-based position
    in its key and the key's row count.  Rows tied on the order columns must
    be interchangeable (identical), as re-sent event copies are.
    """
    spark = df.sparkSession
    shared_dir(spark)
    ship_package(spark)
    reach = max([k for ks in lags.values() for k in ks] + [n - 1 for n in rolls.values()] + [1])
    n_parts = partitions or max(1, spark.sparkContext.defaultParallelism * 2)
    value_cols = sorted(set(lags) | set(rolls))
    tiebreak = F.monotonically_increasing_id()
    laid = (df.withColumn("__tb", tiebreak)
              .repartitionByRange(n_parts, key, *order, "__tb")
              .sortWithinPartitions(key, *order, "__tb")
              .withColumn("__pid", F.spark_partition_id())
              .checkpoint(eager=True))

    # Per partition: rows per key, and the last `reach` rows (bounded by partitions x reach).
    counts = laid.groupBy("__pid", key).agg(F.count(F.lit(1)).alias("c")).collect()
    tail_cols = ["__pid", key, *order, "__tb", *value_cols]
    halo_cols = tail_cols[1:]
    tail_schema = T.StructType([laid.schema[c] for c in tail_cols])

    def last_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keep = None
        for pdf in batches:
            part = pdf[tail_cols]
            keep = part.tail(reach) if keep is None else pd.concat([keep, part]).tail(reach)
        if keep is not None:
            yield keep

    tails = laid.select(*tail_cols).mapInPandas(last_rows, tail_schema).toPandas()

    per_pid: dict[int, list] = {}
    for r in counts:
        per_pid.setdefault(r["__pid"], []).append((r[key], r["c"]))
    pids = sorted(set(per_pid) | set(tails["__pid"].unique()))
    before: dict[int, dict] = {}
    totals: dict = {}
    for pid in pids:
        # Rows of each of this partition's keys that sit in earlier partitions.
        before[pid] = {k: totals.get(k, 0) for k, _ in per_pid.get(pid, [])}
        for k, c in per_pid.get(pid, []):
            totals[k] = totals.get(k, 0) + c
    halos: dict[int, pd.DataFrame] = {}
    carry = tails.iloc[0:0][halo_cols]
    sort_cols = [key, *order, "__tb"]
    for pid in pids:
        halos[pid] = carry.tail(reach)
        mine = tails[tails["__pid"] == pid][halo_cols].sort_values(sort_cols)
        carry = pd.concat([carry, mine]).tail(reach)
    b_halos = spark.sparkContext.broadcast({p: h.to_dict("list") for p, h in halos.items()})
    b_before = spark.sparkContext.broadcast(before)
    b_totals = spark.sparkContext.broadcast(totals)

    out_fields = list(laid.schema.fields)
    for c, ks in lags.items():
        out_fields += [T.StructField(f"{c}_lag{k}", T.DoubleType(), True) for k in ks]
    for c, n in rolls.items():
        out_fields.append(T.StructField(f"{c}_roll{n}", T.DoubleType(), True))
    out_fields += [T.StructField("__pos", T.LongType(), True), T.StructField("__n", T.LongType(), True)]
    out_schema = T.StructType(out_fields)
    names = [f.name for f in out_schema.fields]

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        halo = None
        seen: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            pid = int(pdf["__pid"].iloc[0])
            if halo is None:
                halo = pd.DataFrame(b_halos.value.get(pid, {}))
                seen = dict(b_before.value.get(pid, {}))
            data = pdf.copy()
            data["__halo"] = False
            h = halo.copy()
            h["__halo"] = True
            full = pd.concat([h, data], ignore_index=True) if len(h) else data.reset_index(drop=True)
            g = full.groupby(key, sort=False, dropna=False)
            for c, ks in lags.items():
                for k in ks:
                    full[f"{c}_lag{k}"] = g[c].shift(k).astype(float)
            for c, n in rolls.items():
                full[f"{c}_roll{n}"] = (g[c].rolling(n, min_periods=n).mean()
                                        .reset_index(level=0, drop=True).astype(float))
            body = full[~full["__halo"]].copy()
            local = body.groupby(key, sort=False, dropna=False).cumcount().to_numpy() + 1
            offs = np.array([seen.get(k, 0) for k in body[key]], dtype=np.int64)
            body["__pos"] = offs + local
            body["__n"] = [b_totals.value.get(k, 0) for k in body[key]]
            for k_, c_ in body.groupby(key, sort=False, dropna=False).size().items():
                seen[k_] = seen.get(k_, 0) + int(c_)
            halo = full.loc[:, halo_cols].tail(reach)
            yield body[names]

    return laid.mapInPandas(compute, out_schema).drop("__tb", "__pid")
