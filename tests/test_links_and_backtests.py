"""Event links, tone index, archive loading and backtests, against SQL and plain recomputation."""

import datetime as dt
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from geopulse.operators import features as FE
from geopulse.operators.forest import ForestParams
from geopulse.plans import backtest, documents, themes
from tests.oracle import same_rows

PLANS = os.path.dirname(documents.__file__)
SMALL = ForestParams(n_trees=10, max_depth=3, min_samples_leaf=6, min_samples_split=30, max_features="all")


@pytest.mark.parametrize("name", ["country_tone_index", "event_document_links"])
def test_equals_sql(spark, sf001, name):
    with open(os.path.join(PLANS, f"{name}.sql")) as f:
        same, why = same_rows(getattr(documents, name)(spark, sf001), f.read(), sf001)
    assert same, why


def made_up_index(spark, days=130):
    rng = np.random.default_rng(1)
    rows = [(c, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(rng.normal()), float(rng.normal()))
            for c in ("AA", "BB") for i in range(days if c == "AA" else 20)]
    return spark.createDataFrame(rows, "country string, event_date date, goldstein_wa double, tone_wa double")


def test_backtest_knows_only_earlier_days(spark, scratch):
    index = made_up_index(spark)
    found = backtest.rolling_forecasts(spark, index, f"{scratch}/a", SMALL).toPandas()
    # 30 rows go to the lags; 31 more are there before April, and the series ends in May.
    assert set(found.country) == {"AA"} and sorted({str(o) for o in found.origin}) == ["2024-04-01", "2024-05-01"]
    scored = found[found.actual.notna()]
    assert scored.groupby("origin").size().tolist() == [30, 9]
    later = F.when(F.col("event_date") >= "2024-04-01", 99.0).otherwise(F.col("goldstein_wa"))
    changed = backtest.rolling_forecasts(spark, index.withColumn("goldstein_wa", later), f"{scratch}/b", SMALL).toPandas()
    april = [x[x.origin.astype(str) == "2024-04-01"].sort_values("event_date").y_pred.to_numpy() for x in (found, changed)]
    assert np.array_equal(*april)
    history = FE.stability_feature_frame(index).where("event_date < '2024-04-01'").agg(F.min("y"), F.max("y")).first()
    assert history[0] <= april[0].min() and april[0].max() <= history[1]


def test_hit_rate_counts_the_days_of_the_backtest(spark, sf001):
    errors = backtest.forecast_backtest(spark, sf001, SMALL).toPandas()
    rates = backtest.alert_hit_rate(spark, sf001, SMALL).toPandas().set_index("country")
    assert (errors.mae <= errors.rmse + 1e-12).all()
    assert rates.days.sort_index().equals(errors.groupby("country").days.sum().sort_index())
    assert (rates.hits <= rates[["alerts", "low_days"]].min(axis=1)).all()


def test_label_quality_suggests_names_by_hand_labels(spark, scratch):
    reviews = [("a", "economic "), ("b", "ECONOMIC"), ("c", "SOCIAL"), ("d", None), ("e", "POLITICAL"), ("x", "SOCIAL")]
    pd.DataFrame(reviews, columns=["theme", "label"]).to_parquet(f"{scratch}/theme_reviews.parquet")
    labels = spark.createDataFrame([("a", "SOCIAL"), ("b", "SOCIAL"), ("c", "POLITICAL"), ("d", "POLITICAL"), ("f", "ECONOMIC")],
                                   "theme string, cluster_name string")
    found = {r.cluster_name: r for r in themes.theme_label_quality(spark, scratch, labels).collect()}
    assert (found["SOCIAL"].economic, found["SOCIAL"].agreement, found["SOCIAL"].suggested_name) == (2, 0.0, "ECONOMIC")
    assert (found["POLITICAL"].social, found["POLITICAL"].suggested_name) == (1, "SOCIAL")
    assert (found["ECONOMIC"].agreement, found["ECONOMIC"].suggested_name) == (None, "POLITICAL")
