"""Laws of the jobs whose output no SQL states exactly (data from TEST_DATA_DIR, sf0.01)."""

import math
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from geopulse.plans import documents, events, forecasts, series, themes


def test_theme_kmeans_laws(spark, sf001):
    out = themes.theme_kmeans(spark, sf001).toPandas()
    counts = themes._theme_counts(spark, sf001).count()
    assert len(out) == counts == out["theme"].nunique()
    assert set(out["cluster"]) <= set(range(10))
    firsts = out.groupby("cluster")["theme"].min().sort_index()
    assert list(firsts) == sorted(firsts)
    vecs = themes._theme_vectors(spark, sf001).toPandas()
    X = np.stack([v.toArray() for v in vecs["features"]])
    lab = dict(zip(out["theme"], out["cluster"]))
    y = np.array([lab[t] for t in vecs["theme"]])
    centres = np.stack([X[y == c].mean(axis=0) for c in sorted(set(y))])
    d = ((X[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(y)), [sorted(set(y)).index(c) for c in y]]
    assert np.mean(own <= d.min(axis=1) + 1e-9) > 0.99


def test_theme_pca_is_centred_and_signed(spark, sf001):
    out = themes.theme_pca(spark, sf001).toPandas()
    for c in ("pc1", "pc2", "pc3"):
        assert abs(out[c].mean()) < 1e-9
    assert out["pc1"].var() >= out["pc2"].var() >= out["pc3"].var()


def test_word_vectors_shape_and_reproducible(spark, sf001):
    a = themes.theme_word_vectors(spark, sf001).toPandas().sort_values("token")
    b = themes.theme_word_vectors(spark, sf001).toPandas().sort_values("token")
    assert a["token"].is_unique and all(len(v) == 100 and all(math.isfinite(x) for x in v) for v in a["vector"])
    assert all(np.allclose(x, y) for x, y in zip(a["vector"], b["vector"]))


def test_random_split_is_reproducible_and_balanced(spark):
    from geopulse.operators.timeseries import random_split
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    a = random_split(df, ["k"], 0.8, 42)
    b = random_split(df.repartition(7), ["k"], 0.8, 42)
    assert a.exceptAll(b).count() == 0
    n_test = a.where("part = 'test'").count()
    assert abs(n_test - 4000) <= 3 * math.sqrt(0.16 * 20000) + 1


def test_record_ids_unique_on_real_documents(spark, sf001):
    ids = documents.document_record_ids(spark, sf001)
    assert ids.count() == ids.select("record_id").distinct().count()


def test_approx_sketches_within_bounds(spark, sf001):
    est = {r.month: r.estimate for r in documents.approx_distinct_themes(spark, sf001).collect()}
    docs = spark.read.parquet(f"{sf001}/news_docs.parquet")
    from geopulse.functions.parse import parse_date, split_list
    exact = (docs.select(F.trunc(parse_date("DATE"), "month").alias("m"), F.explode(split_list("THEMES", ";")).alias("t"))
                 .where("m is not null").groupBy("m").agg(F.countDistinct("t").alias("n")).collect())
    assert all(abs(est[r.m] - r.n) <= 0.15 * r.n for r in exact)
    q = events.approx_tone_quantiles(spark, sf001).collect()
    assert all(r.q25 <= r.q50 <= r.q75 for r in q)


def test_stability_forecast_laws(spark, sf001):
    preds = forecasts.stability_forecast(spark, sf001).toPandas()
    for c, g in preds.groupby("country"):
        train = g[g.part == "train"]
        assert g["y_pred"].between(train["y_real"].min() - 1e-9, train["y_real"].max() + 1e-9).all()
        fut = g[g.part == "future"]
        assert len(fut) == 30 and fut["event_date"].min() > g[g.part != "future"]["event_date"].max()


def test_recursive_forecast_thirty_steps(spark, sf001):
    out = forecasts.recursive_forecast(spark, sf001).toPandas()
    feats = series.stability_features(spark, sf001).toPandas()
    for c, g in out.groupby("country"):
        ys = feats[feats.country == c]["y"]
        assert len(g) == 30 and len(ys) >= 31
        assert g["y_pred"].between(ys.min() - 1e-9, ys.max() + 1e-9).all()


def test_daily_refresh_alerts_respect_thresholds(spark, sf001):
    from geopulse.plans.refresh import daily_refresh
    alerts = daily_refresh(spark, sf001, run_date="2024-07-06").toPandas()
    assert len(alerts) > 0 and (alerts["value"] < alerts["threshold"]).all()
    import datetime as dt
    run = dt.date(2024, 7, 6)
    assert (alerts[alerts.kind == "future"]["event_date"] > run).all()
    assert (alerts[alerts.kind == "past"]["event_date"] <= run).all()


def test_events_read_the_written_country_table(spark, sf001, scratch):
    countries = documents.top_document_countries(spark, sf001, out=f"{scratch}/countries")
    a = events.daily_stability_index(spark, sf001, out=f"{scratch}/gold", countries=countries)
    b = events.daily_stability_index(spark, sf001, out=f"{scratch}/gold2")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_theme_models_do_not_count_the_documents_again(spark, sf001):
    files = themes._theme_vectors(spark, sf001).inputFiles()
    assert files and not [f for f in files if "news_docs" in f]
