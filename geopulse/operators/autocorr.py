"""Autocorrelation, partial autocorrelation and ARMA(1,1) fits of keyed series.

ACF is a pure Spark aggregation.  PACF and ARMA need a small least-squares
solve per series; they run as grouped pandas functions, one task per key,
on series of one row per day.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.operators.grouped import spread_by_key
from geopulse.session import ship_package


def acf(df: DataFrame, key: str, order: str, value: str, lags: int = 20) -> DataFrame:
    """Autocorrelation at lags 1..``lags`` (k < n) with the 1.96/sqrt(n) band.

    acf_k = sum_t (y_t - m)(y_{t+k} - m) / sum_t (y_t - m)^2 over the
    non-NULL values in order; NULL when the denominator is 0.
    """
    s = df.select(key, order, F.col(value).alias("y")).where(F.col("y").isNotNull())
    w = Window.partitionBy(key).orderBy(order)
    whole = Window.partitionBy(key)
    s = s.select(key, "y", F.avg("y").over(whole).alias("m"), F.count(F.lit(1)).over(whole).alias("n"),
                 *[F.lead("y", k).over(w).alias(f"l{k}") for k in range(1, lags + 1)])
    dev = F.col("y") - F.col("m")
    sums = s.groupBy(key).agg(F.first("n").alias("n"), F.sum(dev * dev).alias("den"),
                              *[F.sum(dev * (F.col(f"l{k}") - F.col("m"))).alias(f"s{k}") for k in range(1, lags + 1)])
    per_lag = F.explode(F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"s{k}").alias("num"))
                                  for k in range(1, lags + 1)])).alias("p")
    out = sums.select(key, "n", "den", per_lag).select(key, "n", "den", "p.*").where(F.col("lag") < F.col("n"))
    a = F.when(F.col("den") != 0, F.col("num") / F.col("den"))
    band = F.lit(1.96) / F.sqrt(F.col("n").cast("double"))
    return out.select(key, F.col("lag").cast("int"), a.alias("acf"), band.alias("band"),
                      (F.abs(a) > band).alias("significant"))


def pacf_values(y: np.ndarray, lags: int) -> list[tuple[int, float | None]]:
    """PACF by OLS: the coefficient of y_{t-k} regressing y_t on a constant and k lags (n > 2k + 1)."""
    n = len(y)
    out = []
    for k in range(1, lags + 1):
        if n <= 2 * k + 1:
            break
        rows = n - k
        X = np.ones((rows, k + 1))
        for j in range(1, k + 1):
            X[:, j] = y[k - j:n - j]
        target = y[k:]
        beta, _, rank, _ = np.linalg.lstsq(X, target, rcond=None)
        out.append((k, float(beta[k]) if rank == k + 1 else None))
    return out


def pacf(df: DataFrame, key: str, order: str, value: str, lags: int = 20) -> DataFrame:
    """Partial autocorrelation per key at lags 1..``lags``, with the 1.96/sqrt(n) band."""
    s = df.select(F.col(key).alias("key"), F.col(order).alias("t"), F.col(value).cast("double").alias("y")) \
          .where(F.col("y").isNotNull())

    def per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        y = pdf["y"].to_numpy(dtype=float)
        n = len(y)
        vals = pacf_values(y, lags)
        band = 1.96 / math.sqrt(n) if n else None
        return pd.DataFrame({"key": pd.Series([pdf["key"].iloc[0]] * len(vals), dtype=object),
                             "lag": pd.Series([k for k, _ in vals], dtype="int32"),
                             "pacf": pd.Series([v for _, v in vals], dtype="float64"),
                             "band": pd.Series([band] * len(vals), dtype="float64")})

    ship_package(df.sparkSession)
    out = spread_by_key(s, ["key"]).groupBy("key").applyInPandas(per_key, "key string, lag int, pacf double, band double")
    return out.withColumnRenamed("key", key)


def _css_residuals(d: np.ndarray, c: float, phi: float, theta: float) -> np.ndarray:
    """Residuals e_t = d_t - c - phi d_{t-1} - theta e_{t-1} for t >= 2, with e_1 = 0."""
    e = np.zeros(len(d))
    for t in range(1, len(d)):
        e[t] = d[t] - c - phi * d[t - 1] - theta * e[t - 1]
    return e[1:]


def _css_fit_c(d: np.ndarray, phi: float, theta: float) -> tuple[float, float]:
    """For fixed (phi, theta) the residuals are affine in c: solve c in closed form."""
    e0 = _css_residuals(d, 0.0, phi, theta)
    g = _css_residuals(d, 1.0, phi, theta) - e0
    denom = float(g @ g)
    c = -float(e0 @ g) / denom if denom > 0 else 0.0
    e = e0 + c * g
    return c, float(e @ e)


def fit_arma11(d: np.ndarray) -> dict:
    """ARMA(1,1) with a constant by conditional least squares, |phi|, |theta| < 1.

    A coarse grid over (phi, theta) is refined by successive halving around
    the best point; c is solved exactly at every point.
    """
    best = (math.inf, 0.0, 0.0, 0.0)
    grid = np.linspace(-0.95, 0.95, 20)
    for phi in grid:
        for theta in grid:
            c, sse = _css_fit_c(d, phi, theta)
            if sse < best[0]:
                best = (sse, phi, theta, c)
    step = 0.1
    limit = 0.999
    while step > 1e-4:
        improved = False
        _, p0, t0, _ = best
        for dp in (-step, 0.0, step):
            for dt in (-step, 0.0, step):
                phi, theta = p0 + dp, t0 + dt
                if abs(phi) >= limit or abs(theta) >= limit or (dp == 0.0 and dt == 0.0):
                    continue
                c, sse = _css_fit_c(d, phi, theta)
                if sse < best[0]:
                    best, improved = (sse, phi, theta, c), True
        if not improved:
            step /= 2
    sse, phi, theta, c = best
    resid = _css_residuals(d, c, phi, theta)
    return {"c": c, "phi": float(phi), "theta": float(theta), "sigma2": float(np.mean(resid ** 2)), "resid": resid}


def arma_by_key(df: DataFrame, key: str, order: str, diff: str, level_log: str, min_rows: int = 20) -> DataFrame:
    """Fit ARMA(1,1) per key to the non-NULL ``diff`` values and score the fitted levels.

    Fitted levels rebuild the series from the level before the first usable
    difference by accumulating fitted differences; rmse compares them with
    the observed levels.  Keys with fewer than ``min_rows`` usable rows are
    skipped.
    """
    s = df.select(F.col(key).alias("key"), F.col(order).alias("t"), F.col(diff).alias("d"),
                  F.col(level_log).alias("lx")).where(F.col("d").isNotNull())
    schema = "key string, n bigint, c double, phi double, theta double, sigma2 double, rmse double"

    def per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        d = pdf["d"].to_numpy(dtype=float)
        n = len(d)
        if n < min_rows:
            return pd.DataFrame({"key": pd.Series([], dtype=object), "n": pd.Series([], dtype="int64"),
                                 **{c: pd.Series([], dtype="float64")
                                    for c in ("c", "phi", "theta", "sigma2", "rmse")}})
        fit = fit_arma11(d)
        fitted = d.copy()
        fitted[1:] = d[1:] - fit["resid"]
        fitted[0] = fit["c"] + fit["phi"] * 0.0
        lx = pdf["lx"].to_numpy(dtype=float)
        base = lx[0] - d[0]
        levels = np.exp(base + np.cumsum(fitted))
        rmse = float(np.sqrt(np.mean((np.exp(lx) - levels) ** 2)))
        return pd.DataFrame({"key": [pdf["key"].iloc[0]], "n": [n], "c": [fit["c"]], "phi": [fit["phi"]],
                             "theta": [fit["theta"]], "sigma2": [fit["sigma2"]], "rmse": [rmse]})

    ship_package(df.sparkSession)
    return spread_by_key(s, ["key"]).groupBy("key").applyInPandas(per_key, schema).withColumnRenamed("key", key)
