"""Column profiles and distribution summaries.

Each profile is one or two aggregation passes over the table; only the small
per-column result is reshaped into rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stack(df: DataFrame, names: list[str], key: str, fields: list[str]) -> DataFrame:
    """One-row frame with columns ``<i>__<field>`` -> one row per name."""
    parts = ", ".join(
        [f"'{n}', " + ", ".join(f"`{i}__{f}`" for f in fields) for i, n in enumerate(names)])
    return df.selectExpr(f"stack({len(names)}, {parts}) as ({', '.join([key] + fields)})")


def null_profile(df: DataFrame, columns: list[str] | None = None, with_position: bool = False) -> DataFrame:
    """NULL count and percentage of each column (an empty string is not NULL).

    ``position`` (with ``with_position``) is the column's 0-based position.
    """
    cols = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"{i}__nulls") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    extra = []
    for i in range(len(cols)):
        extra += [F.lit(i).alias(f"{i}__position"),
                  F.try_divide(F.lit(100.0) * F.col(f"{i}__nulls"), F.col("__rows")).alias(f"{i}__pct")]
    one = one.select("*", *extra)
    fields = ["position", "nulls", "pct"] if with_position else ["nulls", "pct"]
    return _stack(one, cols, "column_name", fields)


def cardinality(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows, non-NULL rows and exact distinct non-NULL values of each column."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"{i}__non_null"), F.count_distinct(c).alias(f"{i}__distinct_values")]
    one = df.agg(*aggs)
    for i in range(len(columns)):
        one = one.withColumn(f"{i}__rows", F.col("__rows"))
    return _stack(one, columns, "column_name", ["rows", "non_null", "distinct_values"])


def describe(df: DataFrame, measures: list[str], probabilities: tuple[float, ...] = (0.25, 0.5, 0.75),
             accuracy: int = 100_000, bracket_limit: int = 50_000) -> DataFrame:
    """Count, mean, sample deviation, minimum, interpolated quartiles and maximum per measure.

    Quartile p sits at position p*(n-1) of the sorted values, interpolated
    linearly between its neighbours.  The order statistics are exact but no
    task ever holds a measure's values, in two scans:

    1. One aggregation gives the moments and a quantile sketch
       (``percentile_approx``, rank error at most n/accuracy) at p -/+ 2/accuracy,
       which brackets both neighbours of position p*(n-1) once n exceeds
       accuracy/2 (smaller measures use their whole min..max range).
    2. One grouped count over each row's region: rows inside a bracket keep
       their value, rows between brackets collapse into the gap they fall in.
       Walking these counts in order gives the exact values at the target
       ranks.  Its output is bounded by the distinct values inside the
       narrow brackets plus a few gaps.

    A bracket spans at most about 10n/accuracy ranks.  When that could exceed
    ``bracket_limit`` (very large measures), narrowing passes shrink each
    bracket about a hundredfold per scan (``_narrow``) before step 2.
    """
    spark = df.sparkSession
    vals = long_values(df, measures)
    s = 2.0 / accuracy
    probs = sorted({min(1.0, max(0.0, p + d)) for p in probabilities for d in (-2 * s, 2 * s)})
    first = vals.groupBy("measure").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"),
        F.when(F.count("x") >= 2, F.stddev_samp("x")).alias("sd"), F.min("x").alias("min"),
        F.max("x").alias("max"), F.percentile_approx("x", probs, accuracy).alias("sketch")).collect()
    stats = {r["measure"]: r.asDict() for r in first}
    brackets: dict[str, list[tuple[float, float]]] = {}
    for m, st in stats.items():
        marks = dict(zip(probs, st["sketch"]))
        if st["n"] - 1 < 1.0 / s:
            spans = [(st["min"], st["max"])]
        else:
            spans = [(marks[min(1.0, max(0.0, p - 2 * s))], marks[min(1.0, max(0.0, p + 2 * s))])
                     for p in probabilities]
            if 10.0 * st["n"] / accuracy > bracket_limit:
                spans = _narrow(vals, m, st["n"], probabilities, spans, bracket_limit)
        brackets[m] = _merge_spans(spans)
    region, inside = F.lit(None).cast("int"), F.lit(False)
    for m, spans in brackets.items():
        in_m = F.col("measure") == F.lit(m)
        r = F.lit(len(spans) * 2)
        for i in reversed(range(len(spans))):
            lo, hi = spans[i]
            r = F.when(F.col("x") < F.lit(lo), F.lit(2 * i)).when(F.col("x") <= F.lit(hi), F.lit(2 * i + 1)).otherwise(r)
        region = F.when(in_m, r).otherwise(region)
    counted = (vals.select("measure", region.alias("region"), "x")
                   .select("measure", "region", F.when(F.col("region") % 2 == 1, F.col("x")).alias("x"))
                   .groupBy("measure", "region", "x").agg(F.count(F.lit(1)).alias("c")).collect())
    ladder: dict[str, list[tuple[int, float | None, int]]] = {}
    for r in counted:
        ladder.setdefault(r["measure"], []).append((r["region"], r["x"], r["c"]))
    rows = []
    for m in measures:
        st = stats.get(m)
        if st is None or not st["n"]:
            rows.append((m, 0, None, None, None, None, None, None, None))
            continue
        steps = sorted(ladder[m], key=lambda t: (t[0], -math.inf if t[1] is None else t[1]))
        qs = []
        for p in probabilities:
            pos = p * (st["n"] - 1)
            lo = int(math.floor(pos))
            a, b = _kth(steps, lo), _kth(steps, min(lo + 1, st["n"] - 1))
            qs.append(a + (pos - lo) * (b - a))
        rows.append((m, st["n"], st["mean"], st["sd"], st["min"], *qs, st["max"]))
    schema = "measure string, n bigint, mean double, sd double, min double, q25 double, q50 double, q75 double, max double"
    return spark.createDataFrame(rows, schema)


_GRID = [i / 100 for i in range(101)]


def _narrow(vals: DataFrame, measure: str, n: int, probabilities: tuple[float, ...],
            spans: list[tuple[float, float]], limit: int, accuracy: int = 10_000,
            max_passes: int = 8) -> list[tuple[float, float]]:
    """Shrink the brackets of one measure until each holds at most ``limit`` rows.

    Each scan counts, per bracket, the rows below and inside it and sketches
    the in-bracket rows on a 1% grid; the next bracket is the pair of grid
    values around the target's rank inside the old one (widened by the
    sketch's error).  Every bracket keeps both neighbours of position
    p*(n-1), and the sketches are bounded by ``accuracy``.
    """
    eps = 1.0 / accuracy
    in_m = F.col("measure") == F.lit(measure)
    spans = list(spans)
    for _ in range(max_passes):
        aggs = []
        for i, (lo, hi) in enumerate(spans):
            inside = in_m & (F.col("x") >= F.lit(lo)) & (F.col("x") <= F.lit(hi))
            aggs += [F.count_if(in_m & (F.col("x") < F.lit(lo))).alias(f"b{i}"),
                     F.count_if(inside).alias(f"c{i}"),
                     F.percentile_approx(F.when(inside, F.col("x")), _GRID, accuracy).alias(f"g{i}")]
        row = vals.agg(*aggs).first()
        # A bracket is final when small enough, or when it is one value (ties only).
        final = [row[f"c{i}"] <= limit or lo == hi for i, (lo, hi) in enumerate(spans)]
        if all(final):
            return spans
        new = []
        for i, (p, (lo, hi)) in enumerate(zip(probabilities, spans)):
            inside = row[f"c{i}"]
            if final[i]:
                new.append((lo, hi))
                continue
            pos = p * (n - 1)
            first = int(math.floor(pos)) - row[f"b{i}"]
            last = first + 1
            f_lo = first / max(inside - 1, 1) - 2 * eps
            f_hi = last / max(inside - 1, 1) + 2 * eps
            grid = row[f"g{i}"]
            k_lo = max([j for j, g in enumerate(_GRID) if g <= f_lo], default=None)
            k_hi = min([j for j, g in enumerate(_GRID) if g >= f_hi], default=None)
            new.append((lo if k_lo is None else grid[k_lo], hi if k_hi is None else grid[k_hi]))
        if new == spans:
            return spans
        spans = new
    return spans


def _merge_spans(spans: list[tuple[float, float]]) -> list[tuple[float, float]]:
    out: list[list[float]] = []
    for lo, hi in sorted(spans):
        if out and lo <= out[-1][1]:
            out[-1][1] = max(out[-1][1], hi)
        else:
            out.append([lo, hi])
    return [(a, b) for a, b in out]


def _kth(steps: list[tuple[int, float | None, int]], k: int) -> float:
    """The k-th smallest value (0-based) from ordered (region, value, count) steps."""
    seen = 0
    for region, x, c in steps:
        if k < seen + c:
            if x is None:
                raise RuntimeError("order statistic fell outside its sketch bracket")
            return x
        seen += c
    raise RuntimeError("order statistic beyond the row count")


def long_values(df: DataFrame, measures: list[str]) -> DataFrame:
    """``(measure, x)`` rows for the non-NULL values of each measure."""
    parts = ", ".join(f"'{m}', cast(`{m}` as double)" for m in measures)
    return df.selectExpr(f"stack({len(measures)}, {parts}) as (measure, x)").where(F.col("x").isNotNull())


def histogram(df: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Equal-width histograms between each measure's minimum and maximum.

    Bin i (1..B) holds ``lo + (i-1)w <= x < lo + iw``; the maximum falls in
    bin B; a constant measure puts everything in bin 1.  Empty bins are
    reported with count 0.
    """
    vals = long_values(df, list(bins))
    nb = F.create_map(*[x for m, b in bins.items() for x in (F.lit(m), F.lit(b))])
    stats = (vals.groupBy("measure").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
                 .withColumn("nbins", nb[F.col("measure")])
                 .withColumn("w", (F.col("hi") - F.col("lo")) / F.col("nbins")))
    binned = vals.join(F.broadcast(stats), "measure").select(
        "measure",
        F.when(F.col("w") > 0, F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int") + 1,
                                      F.col("nbins").cast("int")))
         .otherwise(F.lit(1)).alias("bin"))
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("measure", "lo", "w", F.explode(F.sequence(F.lit(1), F.col("nbins").cast("int"))).alias("bin"))
    return (grid.join(counts, ["measure", "bin"], "left")
                .select("measure", "bin",
                        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``col`` on an even grid, with Scott's bandwidth.

    h = s * n^(-1/5); the grid runs from min - 3h to max + 3h.  Each task adds
    its values up on the grid, equal ones at once, and passes on one number per
    grid point.  Needs n >= 2 and s > 0, otherwise the result is empty.
    """
    v = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    st = v.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
               F.min("v").alias("vmin"), F.max("v").alias("vmax")).first()
    spark = df.sparkSession
    schema = "point int, x double, density double"
    if st is None or st["n"] < 2 or not st["s"] or st["s"] <= 0:
        return spark.createDataFrame([], schema)
    n, h = st["n"], st["s"] * float(st["n"]) ** -0.2
    lo, hi = st["vmin"] - 3 * h, st["vmax"] + 3 * h
    step = (hi - lo) / (points - 1)
    last = points - 1
    grid_x = F.when(F.col("point") == last, F.lit(hi)).otherwise(F.lit(lo) + F.col("point") * F.lit(step))
    xs = np.append(lo + np.arange(last) * step, hi)

    def kernel_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(points)
        for batch in batches:
            values, counts = np.unique(batch.column("v").to_numpy(), return_counts=True)
            for i in range(0, len(values), 10_000):
                gap = (xs[:, None] - values[None, i:i + 10_000]) / h
                total += np.exp(-gap * gap / 2) @ counts[i:i + 10_000]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(points), pa.int32()), pa.array(total)], names=["point", "k"])

    sums = v.mapInArrow(kernel_sums, "point int, k double").groupBy("point").agg(F.sum("k").alias("k"))
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    norm = F.lit(n * h * math.sqrt(2 * math.pi))
    return (grid.join(sums, "point", "left")
                .select("point", grid_x.alias("x"), (F.coalesce(F.col("k"), F.lit(0.0)) / norm).alias("density")))


def correlations(df: DataFrame, measures: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-NULL.

    NULL, never an error, when either side is constant or fewer than two rows
    exist.  Computed for each unordered pair once and mirrored; the diagonal
    is exactly 1 where defined.
    """
    aggs = []
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i:]]
    for k, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xs, ys = F.when(both, x), F.when(both, y)
        n = F.count(xs)
        sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
        if a == b:
            r = F.when((n >= 2) & (sx > 0), F.lit(1.0))
        else:
            r = F.when((n >= 2) & (sx > 0) & (sy > 0), F.try_divide(F.covar_samp(xs, ys), sx * sy))
        aggs.append(r.alias(f"r{k}"))
    one = df.agg(*aggs)
    rows = []
    for k, (a, b) in enumerate(pairs):
        rows.append(F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"), F.col(f"r{k}").alias("r")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("measure_a"), F.lit(a).alias("measure_b"), F.col(f"r{k}").alias("r")))
    return one.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def approx_quantiles(df: DataFrame, key: str, value: str, probabilities: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key`` with a bounded-memory sketch.

    The rank error is at most n/accuracy, so every group, however skewed,
    keeps a sketch of fixed size.
    """
    return (df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
              .groupBy(key)
              .agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx(value, probabilities, accuracy).alias("__q")))
