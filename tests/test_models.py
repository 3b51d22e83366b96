import numpy as np
import pytest

from geopulse.operators.autocorr import fit_arma11, pacf_values
from geopulse.operators.forest import ForestParams, fit_forest
from geopulse.plans import models
from geopulse.plans.forecasts import forest_grid_search, grid_errors
from geopulse.plans.series import stability_features


def test_forest_beats_mean_and_stays_in_range():
    rng = np.random.default_rng(3)
    X = rng.normal(size=(400, 6))
    y = 3 * X[:, 0] + np.where(X[:, 1] > 0, 2.0, -2.0) + 0.1 * rng.normal(size=400)
    model = fit_forest(X[:300], y[:300], ForestParams(100, 4, 6, 30, "all"), 7)
    pred = model.predict(X[300:])
    assert np.mean((pred - y[300:]) ** 2) < 0.3 * np.var(y[300:])
    assert pred.min() >= y[:300].min() and pred.max() <= y[:300].max()
    imp = model.importances()
    assert abs(imp.sum() - 1) < 1e-9 and imp.argmax() == 0


def test_forest_is_reproducible():
    rng = np.random.default_rng(0)
    X, y = rng.normal(size=(120, 4)), rng.normal(size=120)
    p = ForestParams(20, 3, 2, 4, "onethird")
    a = fit_forest(X, y, p, 11).predict(X)
    b = fit_forest(X, y, p, 11).predict(X)
    assert np.array_equal(a, b)


@pytest.mark.parametrize("depth", [None, 1, 3, 9])
def test_pruned_forest_equals_one_fitted_that_way(depth):
    rng = np.random.default_rng(4)
    X, y = rng.normal(size=(150, 5)), rng.normal(size=150)
    large = fit_forest(X, y, ForestParams(60, None, 4, 10, "all"), 5)
    found = large.pruned_predictions(X, [25, 50], [None, 1, 3, 9], [10, 30])
    for trees in (25, 50):
        for split in (10, 30):
            alone = fit_forest(X, y, ForestParams(trees, depth, 4, split, "all"), 5).predict(X)
            assert np.allclose(found[trees, depth, split], alone)


def test_samples_in_leaves_are_not_sorted_again(monkeypatch):
    sorted_samples, argsort = [], np.argsort

    def counted(a, *args, **kwargs):
        sorted_samples.append(a.size)
        return argsort(a, *args, **kwargs)

    monkeypatch.setattr(np, "argsort", counted)
    # Every split parts the last ten samples from the others, so the tree is as deep as it can be.
    X, y = np.arange(160.0)[:, None], 3.0 ** (np.arange(160) // 10)
    model = fit_forest(X, y, ForestParams(1, None, 10, 20, "all", bootstrap=False), 1)
    assert (model.chunks[0][0] >= 0).sum() == 15
    assert sum(sorted_samples) < 0.7 * 160 * len(sorted_samples)


def test_grid_search_picks_the_setting_with_the_least_error(spark, sf001):
    grid = {"n_trees": [5, 10], "max_depth": [None, 2], "min_samples_split": [10, 30], "min_samples_leaf": [4, 7], "max_features": ["all", "log2"]}
    frame = stability_features(spark, sf001)
    errors = grid_errors(frame, grid).where("status = 'ok'").toPandas()
    assert (errors.groupby("country").size() == 32).all()
    best = forest_grid_search(spark, sf001, grid).toPandas().set_index("country")
    assert np.allclose(best.cv_mse.sort_index(), errors.groupby("country").cv_mse.min().sort_index())
    assert (best.refit_rmse > 0).all()


def test_pacf_matches_brute_force():
    rng = np.random.default_rng(1)
    y = np.cumsum(rng.normal(size=200)) * 0.1 + rng.normal(size=200)
    got = dict(pacf_values(y, 5))
    for k in range(1, 6):
        X = np.column_stack([np.ones(200 - k)] + [y[k - j:200 - j] for j in range(1, k + 1)])
        beta = np.linalg.solve(X.T @ X, X.T @ y[k:])
        assert abs(got[k] - beta[k]) < 1e-9


def test_arma_recovers_planted_coefficients():
    rng = np.random.default_rng(5)
    n, c, phi, theta = 3000, 0.2, 0.6, 0.3
    e = rng.normal(size=n)
    d = np.zeros(n)
    for t in range(1, n):
        d[t] = c + phi * d[t - 1] + e[t] + theta * e[t - 1]
    fit = fit_arma11(d)
    assert abs(fit["phi"] - phi) < 0.05 and abs(fit["theta"] - theta) < 0.05
    assert fit["sigma2"] <= np.var(d)


def test_grouped_pacf_and_arma_with_short_series(spark):
    import datetime as dt

    from geopulse.operators.autocorr import arma_by_key, pacf
    from geopulse.operators.timeseries import log_difference
    rng = np.random.default_rng(2)
    base = dt.date(2024, 1, 1)
    rows = [("short", base + dt.timedelta(days=i), float(i + 1)) for i in range(3)]
    rows += [("long", base + dt.timedelta(days=i), float(5 + rng.normal())) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, d date, y double")
    p = pacf(df, "k", "d", "y", 5).collect()
    assert {r.k for r in p} == {"long"} and len(p) == 5
    a = arma_by_key(log_difference(df, "k", "d", "y"), "k", "d", "d", "lx", 20).collect()
    assert [r.k for r in a] == ["long"] and abs(a[0].phi) < 1 and abs(a[0].theta) < 1


def test_theme_forest_deals_documents_to_enough_tasks(spark, sf001, monkeypatch):
    held, fit = [], models.RandomForestRegressor.fit

    def counted(self, rows):
        held.extend(rows.select("label").rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect())
        return fit(self, rows)

    monkeypatch.setattr(models.RandomForestRegressor, "fit", counted)
    monkeypatch.setattr(models, "FOREST_TASK_ROWS", 200)
    top = models.theme_importance(spark, sf001, k=5, size=20, n_trees=2).collect()
    assert len(held) > 1 and max(held) < 400
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]


def test_boosted_trees_take_no_more_tasks_with_more_shuffle_partitions(spark, monkeypatch):
    import datetime as dt
    rng = np.random.default_rng(5)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(90)]
    rows = [(d, c, float(rng.normal()), float(rng.normal())) for c in ("AA", "BB", "CC") for d in days]
    index = spark.createDataFrame(rows, "event_date date, country string, goldstein_wa double, tone_wa double")
    tasks, fit = [], models.GBTRegressor.fit

    def counted(self, frame, params=None):
        tasks.append(frame.rdd.getNumPartitions())
        return fit(self, frame, params)

    monkeypatch.setattr(models, "stability_index", lambda spark, root: index)
    monkeypatch.setattr(models.GBTRegressor, "fit", counted)
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (3, 20):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            preds = models.boosted_stability_model(spark, "", folds=2, settings=[(2, 2, 0.1, 1.0, "all", 0.0)])
            found.append([r["y_pred"] for r in preds.orderBy("country", "event_date").collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert set(tasks) == {1}
    assert len(found[0]) == 3 * 60 and np.allclose(found[0], found[1], rtol=0, atol=1e-9)
