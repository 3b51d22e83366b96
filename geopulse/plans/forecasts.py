"""Per-country forecasts: random forests fitted for every country in one job.

Each country's feature rows (one per day) are grouped into one task where a
NumPy forest is fitted and scored; countries run in parallel across the
cluster, and a failing country is reported without stopping the others.
Results of all countries are published in one write.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.operators import features as FE
from geopulse.operators import timeseries as TS
from geopulse.operators.forest import ForestParams, fit_forest, key_seed
from geopulse.operators.grouped import STATUS, for_each_key, report_row
from geopulse.operators.joins import bounded_broadcast
from geopulse.plans.common import stability_index
from geopulse.session import run_dir
from geopulse.sources.tables import write_table

log = logging.getLogger("geopulse")

# Per-country stability forest: 200 trees of depth 4, all features at each split,
# at least 6 rows per leaf and 30 rows to split a node.
STABILITY_PARAMS = ForestParams(n_trees=200, max_depth=4, min_samples_leaf=6, min_samples_split=30,
                                max_features="all")
# Per-country tone forest: 200 trees of depth 4, one third of the features per split.
TONE_PARAMS = ForestParams(n_trees=200, max_depth=4, min_samples_leaf=1, min_samples_split=2,
                           max_features="onethird")
MIN_FEATURE_ROWS = 31
MIN_TONE_DAYS = 101

PREDICTION_SCHEMA = ("country string, event_date date, part string, y_pred double, y_real double, "
                     "status string")


def _publish(spark: SparkSession, rows: DataFrame, job: str, out: str | None, date_col: str) -> DataFrame:
    """Write all countries' rows once, log the report rows and return the predictions."""
    out = out or f"{run_dir(spark, job)}/predictions"
    write_table(rows, out)
    table = spark.read.parquet(out)
    report = table.where(F.col(STATUS) != F.lit("ok")).select("country", STATUS).collect()
    for r in report:
        log.warning("%s: country %s %s", job, r["country"], r[STATUS])
    return table.where(F.col(STATUS) == F.lit("ok")).drop(STATUS)


def absent_countries(series: DataFrame, features: DataFrame) -> DataFrame:
    """Report rows for the countries of ``series`` that are too short to have any feature row."""
    return (series.select("country").distinct().join(features.select("country").distinct(), "country", "left_anti")
            .withColumn(STATUS, F.lit("skipped: 0 feature rows")))


def stability_forecast_rows(frame: DataFrame, params: ForestParams = STABILITY_PARAMS,
                            horizon: int = FE.HORIZON, seed_of: Callable[[str], int] = key_seed) -> DataFrame:
    """Train/test/future predictions of every country, plus report rows for skipped or failed ones."""
    feats = FE.STABILITY_FEATURES
    split = TS.time_split(frame, "country", "event_date").select("country", "event_date", "part", "y", *feats)
    future = FE.replay_future_features(frame, horizon).select(
        "country", "event_date", F.lit("future").alias("part"), F.lit(None).cast("double").alias("y"), *feats)
    rows = split.unionByName(future)
    names = [f.split(" ")[0] for f in PREDICTION_SCHEMA.split(", ")]

    def fit_score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("event_date")
        known = pdf[pdf["part"] != "future"]
        if len(known) < MIN_FEATURE_ROWS:
            return report_row(pdf, ["country"], names, f"skipped: {len(known)} feature rows")
        train = known[known["part"] == "train"]
        model = fit_forest(train[feats].to_numpy(float), train["y"].to_numpy(float), params,
                           seed_of(pdf["country"].iloc[0]))
        out = pdf[["country", "event_date", "part"]].copy()
        out["y_pred"] = model.predict(pdf[feats].to_numpy(float))
        out["y_real"] = pdf["y"].to_numpy(float)
        out[STATUS] = "ok"
        return out

    return for_each_key(rows, "country", fit_score, PREDICTION_SCHEMA)


def feature_frame_table(spark: SparkSession, root: str, out: str, index: DataFrame | None = None) -> DataFrame:
    """Write the stability feature frame once and return the written table.

    The fit reads it three ways (split, replay horizon, key count), so
    writing it cuts the lineage back to the raw events.
    """
    write_table(FE.stability_feature_frame(stability_index(spark, root) if index is None else index), out)
    return spark.read.parquet(out)


def stability_forecast(spark: SparkSession, root: str, params: ForestParams = STABILITY_PARAMS,
                       out: str | None = None) -> DataFrame:
    """Fit a forest per country, score its history and its 30-day replay horizon, publish one table."""
    base = run_dir(spark, "stability_forecast")
    write_table(stability_index(spark, root), f"{base}/index")
    index = spark.read.parquet(f"{base}/index")
    frame = feature_frame_table(spark, root, f"{base}/features", index)
    rows = stability_forecast_rows(frame, params).unionByName(absent_countries(index, frame), allowMissingColumns=True)
    return _publish(spark, rows, "stability_forecast", out or f"{base}/predictions", "event_date")


def tone_forecast_rows(features: DataFrame, split: DataFrame, days: DataFrame,
                       params: ForestParams = TONE_PARAMS) -> DataFrame:
    """Train/test predictions of every country with enough tone days; report rows for the others."""
    feats = FE.TONE_FEATURES
    rows = (features.join(split, ["country", "doc_date"]).join(days, "country")
                    .select("country", F.col("doc_date").alias("event_date"), "part", "y", "tone_days", *feats))
    names = [f.split(" ")[0] for f in PREDICTION_SCHEMA.split(", ")]

    def fit_score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("event_date")
        n_days = int(pdf["tone_days"].iloc[0])
        if n_days < MIN_TONE_DAYS:
            return report_row(pdf, ["country"], names, f"skipped: {n_days} tone days")
        train, test = pdf[pdf["part"] == "train"], pdf[pdf["part"] == "test"]
        if train.empty or test.empty:
            return report_row(pdf, ["country"], names, "skipped: no train or no test rows")
        model = fit_forest(train[feats].to_numpy(float), train["y"].to_numpy(float), params,
                           key_seed(pdf["country"].iloc[0]))
        out = pdf[["country", "event_date", "part"]].copy()
        out["y_pred"] = model.predict(pdf[feats].to_numpy(float))
        out["y_real"] = pdf["y"].to_numpy(float)
        out[STATUS] = "ok"
        return out

    return for_each_key(rows, "country", fit_score, PREDICTION_SCHEMA)


def tone_forecast_from(spark: SparkSession, daily_tone: DataFrame, params: ForestParams = TONE_PARAMS,
                       seed: int = 42, out: str | None = None, min_documents: int = 0) -> DataFrame:
    """Per-country tone forests on a daily economic tone series; logs train and test RMSE per country.

    Countries with fewer than ``min_documents`` documents (column ``docs``) are reported as skipped.
    """
    rare = None
    if min_documents:
        docs = daily_tone.groupBy("country").agg(F.sum("docs").alias("n"))
        rare = docs.where(F.col("n") < min_documents).select(
            "country", F.format_string("skipped: %d documents", "n").alias(STATUS))
        daily_tone = daily_tone.join(rare, "country", "left_anti")
    features = FE.tone_features(daily_tone)
    split = TS.random_split(features.select("country", "doc_date"), ["country", "doc_date"], 0.8, seed)
    days = daily_tone.groupBy("country").agg(F.count(F.lit(1)).alias("tone_days"))
    rows = tone_forecast_rows(features, split, days, params).unionByName(absent_countries(days, features), allowMissingColumns=True)
    if rare is not None:
        rows = rows.unionByName(rare, allowMissingColumns=True)
    preds = _publish(spark, rows, "tone_forecast", out, "event_date")
    rmse = preds.groupBy("country", "part").agg(F.sqrt(F.avg(F.pow(F.col("y_pred") - F.col("y_real"), 2))).alias("rmse"))
    for r in rmse.collect():
        log.info("tone_forecast: %s %s rmse %.6f", r["country"], r["part"], r["rmse"])
    return preds.select("country", F.col("event_date").alias("doc_date"), "part", "y_pred", "y_real")


RECURSIVE_SCHEMA = "country string, event_date date, step int, y_pred double, status string"


def recursive_forecast_rows(frame: DataFrame, params: ForestParams = STABILITY_PARAMS,
                            horizon: int = FE.HORIZON) -> DataFrame:
    """Step-by-step forecasts feeding each prediction back as the next day's lag 1."""
    feats = FE.STABILITY_FEATURES
    names = [f.split(" ")[0] for f in RECURSIVE_SCHEMA.split(", ")]
    rows = frame.select("country", "event_date", "y", "tone_wa", *feats)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("event_date")
        if len(pdf) < MIN_FEATURE_ROWS:
            return report_row(pdf, ["country"], names, f"skipped: {len(pdf)} feature rows")
        model = fit_forest(pdf[feats].to_numpy(float), pdf["y"].to_numpy(float), params,
                           key_seed(pdf["country"].iloc[0]))
        last = pdf.iloc[-1]
        x = last[feats].to_numpy(float).copy()
        ys = pdf["y"].to_numpy(float)
        i1, i7, i30, it = (feats.index(c) for c in ("y_lag1", "y_lag7", "y_lag30", "tone_lag1"))
        preds = []
        for step in range(1, horizon + 1):
            if step > 1:
                x[i1] = preds[-1]
                x[i7] = ys[-7:].mean()
                x[i30] = ys[-30:].mean()
                x[it] = float(last["tone_wa"])
            preds.append(float(model.predict(x[None, :])[0]))
        dates = pd.to_datetime(last["event_date"]) + pd.to_timedelta(np.arange(1, horizon + 1), unit="D")
        return pd.DataFrame({"country": last["country"], "event_date": dates.date, "step": np.arange(1, horizon + 1),
                             "y_pred": preds, STATUS: "ok"})

    return for_each_key(rows, "country", run, RECURSIVE_SCHEMA)


def recursive_forecast(spark: SparkSession, root: str, params: ForestParams = STABILITY_PARAMS,
                       out: str | None = None) -> DataFrame:
    """Recursive 30-day forecasts per country with the forest refitted on all its rows."""
    base = run_dir(spark, "recursive_forecast")
    frame = feature_frame_table(spark, root, f"{base}/features")
    return _publish(spark, recursive_forecast_rows(frame, params), "recursive_forecast",
                    out or f"{base}/predictions", "event_date")


# Settings tried by the grid search: 1,260 in all.
FOREST_GRID = {
    "n_trees": [150, 200, 250, 300, 350],
    "max_depth": [None, 1, 2, 3, 4, 5, 10],
    "min_samples_split": [10, 20, 30],
    "min_samples_leaf": [4, 5, 6, 7],
    "max_features": ["all", "sqrt", "log2"],
}
_SETTING = "n_trees int, max_depth int, min_samples_split int, min_samples_leaf int, max_features string"
GRID_SCHEMA = f"country string, {_SETTING}, cv_mse double, status string"


def fold_errors(X: np.ndarray, y: np.ndarray, leaf: int, features: str, grid: dict[str, list], folds: int, seed: int) -> dict[tuple, float]:
    """Mean squared error over contiguous folds, for every ``(trees, depth, rows to split)`` of the grid.

    One forest per fold, with the most trees and the fewest limits, holds all the others.
    """
    trees, depths, splits = grid["n_trees"], grid["max_depth"], grid["min_samples_split"]
    deepest = None if None in depths else max(depths)
    params = ForestParams(max(trees), deepest, leaf, min(splits), features)
    bounds = np.linspace(0, len(y), folds + 1).astype(int)
    errors: dict[tuple, list] = {}
    for a, b in zip(bounds[:-1], bounds[1:]):
        train = np.r_[0:a, b:len(y)]
        found = fit_forest(X[train], y[train], params, seed).pruned_predictions(X[a:b], trees, depths, splits)
        for setting, predicted in found.items():
            errors.setdefault(setting, []).append(np.mean((predicted - y[a:b]) ** 2))
    return {setting: float(np.mean(e)) for setting, e in errors.items()}


def grid_errors(frame: DataFrame, grid: dict[str, list], folds: int = 5) -> DataFrame:
    """Cross-validated error of every setting of ``grid`` for every country.

    Each country, leaf size and feature choice is a task of its own; the other
    settings are read off the forests that it fits.
    """
    feats = FE.STABILITY_FEATURES
    names = [f.split(" ")[0] for f in GRID_SCHEMA.split(", ")]
    tasks = F.explode(F.array(*[F.struct(F.lit(leaf).alias("min_samples_leaf"), F.lit(m).alias("max_features"))
                                for leaf in grid["min_samples_leaf"] for m in grid["max_features"]])).alias("g")
    keys = ["country", "min_samples_leaf", "max_features"]

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("event_date")
        if len(pdf) < max(MIN_FEATURE_ROWS, folds * 2):
            return report_row(pdf, keys, names, f"skipped: {len(pdf)} feature rows")
        country, leaf, features = pdf[keys].iloc[0]
        errors = fold_errors(pdf[feats].to_numpy(float), pdf["y"].to_numpy(float), int(leaf), features, grid, folds, key_seed(country))
        out = pd.DataFrame([(country, t, d, s, leaf, features, e, "ok") for (t, d, s), e in errors.items()], columns=names)
        return out.astype({"max_depth": "Int64"})

    return for_each_key(frame.select("country", "event_date", "y", *feats, tasks).select("*", "g.*").drop("g"), keys, score, GRID_SCHEMA)


def forest_grid_search(spark: SparkSession, root: str, grid: dict[str, list] | None = None, folds: int = 5) -> DataFrame:
    """Tune each country's stability forest over a grid with contiguous folds; refit the best setting.

    Returns the best setting of each country (``max_depth`` is NULL for no
    limit), its cross-validated error, and the in-sample error of the forest
    that is refitted on all the country's rows.
    """
    base, feats = run_dir(spark, "forest_grid_search"), FE.STABILITY_FEATURES
    frame = feature_frame_table(spark, root, f"{base}/features").select("country", "event_date", "y", *feats)
    write_table(grid_errors(frame, grid or FOREST_GRID, folds), f"{base}/errors")
    scored = spark.read.parquet(f"{base}/errors")
    for r in scored.where(F.col(STATUS) != "ok").select("country", STATUS).distinct().collect():
        log.warning("forest_grid_search: country %s %s", r["country"], r[STATUS])
    setting = [f.split(" ")[0] for f in _SETTING.split(", ")]
    # The smallest error; among equals the smallest setting.
    best = scored.where(F.col(STATUS) == "ok").groupBy("country").agg(F.min(F.struct("cv_mse", *setting)).alias("b")).select("country", "b.*")
    schema = GRID_SCHEMA.replace(", status string", ", refit_rmse double, rows bigint, status string")

    def refit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("event_date")
        first = pdf.iloc[0]
        depth = None if pd.isna(first["max_depth"]) else int(first["max_depth"])
        params = ForestParams(int(first["n_trees"]), depth, int(first["min_samples_leaf"]), int(first["min_samples_split"]), first["max_features"])
        X, y = pdf[feats].to_numpy(float), pdf["y"].to_numpy(float)
        error = fit_forest(X, y, params, key_seed(first["country"])).predict(X) - y
        row = pdf[["country", *setting, "cv_mse"]].head(1).astype({"max_depth": "Int64"})
        return row.assign(refit_rmse=float(np.sqrt(np.mean(error ** 2))), rows=len(pdf), **{STATUS: "ok"})

    out = for_each_key(frame.join(bounded_broadcast(best), "country"), "country", refit, schema)
    return out.where(F.col(STATUS) == "ok").drop(STATUS)
