import datetime as dt

from pyspark.sql import functions as F

from geopulse.operators import alerts as AL
from geopulse.operators import documents as D
from geopulse.operators import features as FE
from geopulse.operators import profile as PR
from geopulse.operators import timeseries as TS
from geopulse.operators.aggregate import weighted_mean


def test_weighted_mean_example_and_zero_weights(spark):
    rows = [("d", 2.0, 1.0, 1), ("d", -4.0, 3.0, 3), ("z", 1.0, 1.0, 0), ("z", 5.0, 2.0, 0)]
    df = spark.createDataFrame(rows, "k string, g double, t double, m bigint")
    incomplete = spark.createDataFrame([("d", 9.0, None, 5)], "k string, g double, t double, m bigint")
    clean = df.unionByName(incomplete).na.drop()
    out = {r.k: (r.g, r.t) for r in weighted_mean(clean, ["k"], {"g": "g", "t": "t"}, "m").collect()}
    assert out["d"] == (-2.5, 2.5)
    assert out["z"] == (None, None)


def test_label_documents_and_shares(spark):
    # Invented documents: theme codes A, B, Z stand for real taxonomy entries.
    docs = spark.createDataFrame([("r1", "A;A;B;Z;", -3.0), ("r2", "Z;", 1.0), ("r3", ";", 1.0)],
                                 "id string, THEMES string, tone_avg double")
    labels = spark.createDataFrame([("A", "ECONOMIC"), ("B", "SOCIAL")], "theme string, label string")
    out = D.label_documents(docs, labels, "id", ["tone_avg"])
    got = {r.id: (r.themes, r.labels) for r in out.collect()}
    assert got["r1"] == (["A", "A", "B"], ["ECONOMIC", "ECONOMIC", "SOCIAL"])
    assert got["r2"] == ([], []) and got["r3"] == ([], [])
    shares = {r.id: r for r in D.label_shares(out).collect()}
    r1 = shares["r1"]
    assert round(r1.economic_share, 6) == 66.666667 and round(r1.social_share, 6) == 33.333333
    assert r1.political_share == 0.0 and round(r1.economic_tone, 6) == -2.0
    assert shares["r2"].economic_share is None and shares["r2"].economic_tone is None


def test_filter_documents_cutoff_and_polarity(spark):
    rows = [("20230802", "1#X#US", "1,0,0,49.9"), ("20230802", "1#X#US", "1,0,0,50"), ("20230802", "1#X#US", None),
            ("20230801", "1#X#US", "1,0,0,1"), ("2023xx02", "1#X#US", "1,0,0,1")]
    df = spark.createDataFrame(rows, "DATE string, LOCATIONS string, TONE string")
    assert D.filter_documents(df).count() == 1


def test_lags_count_rows_not_days(spark):
    rows = [("k", dt.date(2024, 1, d), float(d)) for d in (1, 2, 5)]
    df = spark.createDataFrame(rows, "k string, d date, y double")
    out = df.select("d", TS.lag("y", 1, "k", "d").alias("l")).orderBy("d").collect()
    assert out[-1].l == 2.0


def _index(spark, n_rows, country="C"):
    base = dt.date(2024, 1, 1)
    rows = [(base + dt.timedelta(days=i), country, float(i % 5) + 0.5, float(i % 3)) for i in range(n_rows)]
    return spark.createDataFrame(rows, "event_date date, country string, goldstein_wa double, tone_wa double")


def test_feature_rows_lose_first_thirty(spark):
    df = _index(spark, 30, "A").unionByName(_index(spark, 31, "B"))
    got = {r.country: r["count"] for r in FE.stability_features(df).groupBy("country").count().collect()}
    assert got == {"B": 1}


def test_time_split_eleven_rows(spark):
    df = _index(spark, 11)
    parts = {r.part: r["count"] for r in TS.time_split(df, "country", "event_date").groupBy("part").count().collect()}
    assert parts == {"train": 8, "test": 3}


def test_rolling_mean_includes_current_row(spark):
    vals = [2.178070, 4.65, -2.0, 7.4, 2.779928, 3.363636, 3.4]
    base = dt.date(2024, 1, 1)
    df = spark.createDataFrame([("k", base + dt.timedelta(days=i), v) for i, v in enumerate(vals)],
                               "k string, d date, y double")
    last = df.select("d", TS.rolling_mean("y", "k", "d", 7).alias("r")).orderBy(F.desc("d")).first()
    # The seven inputs are themselves rounded to six places, so the mean can differ in the sixth.
    assert abs(last.r - 3.110234) <= 1e-6


def test_replay_horizon_short_series_skipped(spark):
    df = _index(spark, 60, "A").unionByName(_index(spark, 61, "B"))
    frame = FE.stability_feature_frame(df)
    got = {r.country: r["count"] for r in FE.replay_future_features(frame).groupBy("country").count().collect()}
    assert got == {"B": 30}


def test_hold_horizon_repeats_last_value(spark):
    vals = [2.178070, 4.65, -2.0, 7.4, 2.779928, 3.363636, 3.4]
    df = _index(spark, 40)
    df = df.withColumn("goldstein_wa", F.when(F.col("event_date") == dt.date(2024, 2, 9), F.lit(vals[-1]))
                       .otherwise(F.col("goldstein_wa")))
    out = FE.hold_future_features(FE.stability_feature_frame(df)).collect()
    assert len(out) == 30 and all(r.y_lag1 == r.y_lag7 == r.y_lag30 == 3.4 for r in out)


def test_thresholds_example(spark):
    df = spark.createDataFrame([("C", float(v)) for v in (4, 2, 0, -6)], "country string, y double")
    got = {r.fraction: round(r.threshold, 6) for r in AL.thresholds(df, "country", ["y"], [0.3, 0.7]).collect()}
    assert got == {0.3: -1.8, 0.7: -4.2}


def test_alerts_equal_threshold_and_as_of(spark):
    # Values 4, 2, 0, -6: the y_pred threshold at 0.3 is -1.8 and the y_real one at 0.7 is -4.2.
    d = [dt.date(2024, 8, i) for i in (1, 2, 3, 4)]
    rows = [("C", d[0], -6.0, 4.0), ("C", d[1], 4.0, 2.0), ("C", d[2], None, 0.0), ("C", d[3], None, -6.0)]
    preds = spark.createDataFrame(rows, "country string, event_date date, y_real double, y_pred double")
    fut = AL.future_alerts(preds, d[0]).collect()
    assert [r.event_date for r in fut] == [d[3]]
    past = AL.past_alerts(preds, d[0]).collect()
    assert [r.event_date for r in past] == [d[0]]


def test_histogram_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 10)], "GoldsteinScale double")
    out = {r.bin: r["count"] for r in PR.histogram(df, {"GoldsteinScale": 20}).collect()}
    assert out[20] == 1 and sum(out.values()) == 4 and len(out) == 20


def test_density_matches_brute_force(spark):
    import math
    vals = [-3.0, -1.0, 0.5, 0.5, 2.0, 7.0]
    df = spark.createDataFrame([(v,) for v in vals], "AvgTone double")
    got = {r.point: (r.x, r.density) for r in PR.density(df, "AvgTone", 50).collect()}
    n = len(vals)
    mean = sum(vals) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    h = s * n ** -0.2
    for p, (x, d) in got.items():
        ref = sum(math.exp(-(x - v) ** 2 / (2 * h * h)) for v in vals) / (n * h * math.sqrt(2 * math.pi))
        assert abs(d - ref) < 1e-12


def test_correlations_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 7.0)], "a double, b double, c double")
    got = {(r.measure_a, r.measure_b): r.r for r in PR.correlations(df, ["a", "b", "c"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("b", "b")] is None and got[("a", "b")] is None
    assert got[("a", "c")] == got[("c", "a")]


def test_exact_quartiles_with_narrowing_passes(spark):
    import numpy as np
    rng = np.random.default_rng(4)
    vals = np.concatenate([rng.normal(size=15000), np.full(3000, 0.25), rng.integers(0, 5, 2000).astype(float)])
    df = spark.createDataFrame([(float(v),) for v in vals], "AvgTone double").repartition(6)
    for kwargs in ({}, {"accuracy": 1000, "bracket_limit": 40}):
        r = PR.describe(df, ["AvgTone"], **kwargs).first()
        assert [r.q25, r.q50, r.q75] == [float(np.quantile(vals, q)) for q in (0.25, 0.5, 0.75)]
        assert r.n == len(vals) and r.min == vals.min() and r.max == vals.max()
