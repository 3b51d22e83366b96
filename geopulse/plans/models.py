"""Pooled models fitted with MLlib over all rows at once.

These fits see every row of the table, so they use MLlib's distributed
trees: features are assembled into vectors on the executors and only the
fitted model reaches the driver.  Splits into training and test rows are
derived from row values (an MD5-based number), so they do not depend on
partitioning.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.functions import parse as P
from geopulse.functions.calendar import calendar_fields
from geopulse.operators import documents as D
from geopulse.operators import features as FE
from geopulse.operators import timeseries as TS
from geopulse.operators.alerts import regression_metrics
from geopulse.operators.aggregate import ranked
from geopulse.operators.records import with_record_id
from geopulse.operators.sequence import ordered_features
from geopulse.plans.common import stability_index
from geopulse.session import run_dir
from geopulse.sources.tables import read_events, read_table, write_table

log = logging.getLogger("geopulse")


def _publish_predictions(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    out = f"{run_dir(spark, job)}/predictions"
    write_table(df, out)
    return spark.read.parquet(out)


def _log_metrics(job: str, preds: DataFrame, keys: list[str]) -> list:
    rows = regression_metrics(preds, keys).collect()
    for r in rows:
        log.info("%s %s: n=%d mse=%.6f rmse=%.6f mae=%.6f r2=%s", job, [r[k] for k in keys], r["n"], r["mse"],
                 r["rmse"], r["mae"], r["r2"])
    return rows


def pooled_tone_forest_from(spark: SparkSession, shares: DataFrame, seed: int = 42) -> DataFrame:
    """One forest predicting economic tone from average tone and the social and political shares.

    Rows split 80/20 by a seeded hash of their values; the forest uses MLlib
    defaults with a fixed seed.  Test RMSE is logged.
    """
    feats = ["tone_avg", "social_share", "political_share"]
    rows = shares.where(F.col("tone_avg").isNotNull() & F.col("social_share").isNotNull()
                        & F.col("political_share").isNotNull() & F.col("economic_tone").isNotNull())
    rows = TS.random_split(rows, ["doc_date", "country", "tone_avg", "social_share", "political_share",
                                  "economic_share", "economic_tone"], 0.8, seed)
    model = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="features"),
                             RandomForestRegressor(featuresCol="features", labelCol="economic_tone", seed=seed)]) \
        .fit(rows.where(F.col("part") == "train"))
    scored = model.transform(rows).select("doc_date", "country", "part", F.col("economic_tone").alias("y_real"),
                                          F.col("prediction").alias("y_pred"))
    preds = _publish_predictions(spark, scored, "pooled_tone_forest")
    _log_metrics("pooled_tone_forest", preds.where(F.col("part") == "test"), [])
    return preds


# Documents that one task of the theme forest holds, with a few kilobytes of features and tree weights each.
FOREST_TASK_ROWS = 5_000


def theme_importance(spark: SparkSession, root: str, k: int = 10, size: int = D.VOCABULARY_SIZE,
                     n_trees: int = 100, seed: int = 42, model_out: str | None = None) -> DataFrame:
    """Themes ranked by their importance in a forest predicting a document's negative tone.

    Features are the top-``size`` theme flags as a sparse binary vector.  The
    forest is fitted on a seeded 80% of documents; RMSE, MAE and R-squared are
    logged for the held-out 20%, and the model is saved.  The features are
    written once, and the fit deals them to as many tasks as there are
    documents for, in a fixed order, so the forest doesn't depend on the cluster.
    """
    base = run_dir(spark, "theme_importance")
    docs = D.theme_documents(with_record_id(read_table(spark, root, "news_docs")))
    vocab = D.vocabulary(D.theme_counts(docs), size)
    rows = docs.select("record_id", P.split_list("THEMES", ";").alias("pieces"),
                       P.tone_negative("TONE").alias("label")).where(F.col("label").isNotNull())
    rows = TS.random_split(rows, ["record_id"], 0.8, seed)
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="pieces", outputCol="features", binary=True)
    rf = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=n_trees, seed=seed)
    write_table(cv.transform(rows).select("record_id", "part", "label", "features"), f"{base}/features")
    vec = spark.read.parquet(f"{base}/features")
    train = vec.where(F.col("part") == "train")
    tasks = -(-train.count() // FOREST_TASK_ROWS)
    model = rf.fit(train.repartition(max(1, tasks), "record_id").sortWithinPartitions("record_id"))
    model_out = model_out or f"{base}/model"
    model.write().overwrite().save(model_out)
    test = model.transform(vec.where(F.col("part") == "test")).select(
        F.col("label").alias("y_real"), F.col("prediction").alias("y_pred"))
    _log_metrics("theme_importance held-out", test, [])
    imp = model.featureImportances.toArray().tolist()
    table = spark.createDataFrame([(t, float(v)) for t, v in zip(vocab, imp)], "theme string, importance double")
    top = table.orderBy(F.col("importance").desc(), F.col("theme").asc()).limit(k)
    return ranked(top, [F.col("importance").desc(), F.col("theme").asc()]) \
        .select(F.col("rank").cast("int"), "theme", "importance")


EVENT_FEATURES = ["day", "week", "month", "year", "weekday", "g_lag1", "g_lag7", "tone_lag1", "mentions_lag1",
                  "g_roll7", "tone_roll7", "mentions_roll7", "QuadClass", "event_code_num"]


def event_goldstein_features(events: DataFrame) -> DataFrame:
    """Per-event features ordered by (event day, id) within the event's location country.

    Lags and 7-row means come from ``ordered_features``, which spreads a hot
    country over many balanced partitions instead of one window task.
    Rows with any NULL feature or label are dropped.
    """
    key = "country"
    e = events.select("GLOBALEVENTID", P.parse_date("SQLDATE").alias("event_date"),
                      F.col("ActionGeo_CountryCode").alias(key), "GoldsteinScale", "AvgTone",
                      F.col("NumMentions").cast("double").alias("NumMentions"),
                      "QuadClass", F.col("EventCode").try_cast("double").alias("event_code_num")) \
              .where(F.col("event_date").isNotNull() & F.col(key).isNotNull())
    seq = ordered_features(e, key, ["event_date", "GLOBALEVENTID"],
                           lags={"GoldsteinScale": [1, 7], "AvgTone": [1], "NumMentions": [1]},
                           rolls={"GoldsteinScale": 7, "AvgTone": 7, "NumMentions": 7})
    cal = calendar_fields(F.col("event_date"), "mon0")
    out = seq.select("GLOBALEVENTID", key, "event_date", F.col("GoldsteinScale").alias("label"),
                     *[c.alias(n) for n, c in cal.items()],
                     F.col("GoldsteinScale_lag1").alias("g_lag1"), F.col("GoldsteinScale_lag7").alias("g_lag7"),
                     F.col("AvgTone_lag1").alias("tone_lag1"), F.col("NumMentions_lag1").alias("mentions_lag1"),
                     F.col("GoldsteinScale_roll7").alias("g_roll7"), F.col("AvgTone_roll7").alias("tone_roll7"),
                     F.col("NumMentions_roll7").alias("mentions_roll7"),
                     F.col("QuadClass").cast("double").alias("QuadClass"), "event_code_num")
    return out.na.drop(how="any", subset=["label"] + EVENT_FEATURES)


def event_goldstein_forest(spark: SparkSession, root: str, n_trees: int = 100, seed: int = 42) -> DataFrame:
    """Predict each event's Goldstein score with a 100-tree forest; rows are the test events.

    The last 20% of each country's kept event rows are the test set; test MSE is logged.
    """
    feats = event_goldstein_features(read_events(spark, root))
    pos = ordered_features(feats, "country", ["event_date", "GLOBALEVENTID"], {}, {})
    n_test = F.ceil(F.col("__n") * F.lit(0.2))
    split = pos.withColumn("part", F.when(F.col("__pos") > F.col("__n") - n_test, "test").otherwise("train")) \
               .drop("__pos", "__n")
    asm = VectorAssembler(inputCols=EVENT_FEATURES, outputCol="features")
    model = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=n_trees, seed=seed) \
        .fit(asm.transform(split.where(F.col("part") == "train")))
    test = model.transform(asm.transform(split.where(F.col("part") == "test"))).select(
        "GLOBALEVENTID", "country", F.col("label").alias("y_real"), F.col("prediction").alias("y_pred"))
    preds = _publish_predictions(spark, test, "event_goldstein_forest")
    _log_metrics("event_goldstein_forest test", preds, [])
    return preds


# Settings that the boosted model tries: (trees, depth, learning rate, row sampling, feature sampling, minimum gain).
BOOSTED_SETTINGS = [(15, 3, 0.1, 0.8, "all", 0.0), (10, 4, 0.1, 1.0, "onethird", 0.0), (10, 3, 0.2, 0.8, "sqrt", 0.01)]

# Training rows that one task of the boosted trees holds.
BOOSTED_TASK_ROWS = 50_000


def boosted_stability_model(spark: SparkSession, root: str, folds: int = 5, seed: int = 42,
                            settings: list[tuple] | None = None) -> DataFrame:
    """Squared-error gradient-boosted trees on the stability features, tuned by cross-validation.

    ``settings`` lists what to try, by default :data:`BOOSTED_SETTINGS`; each
    is fitted once per fold.  Folds are contiguous blocks of each country's
    training rows.  The best setting is refitted on all training rows and
    scored on each country's latest fifth.

    Every level of every tree is a Spark job of its own, so the training rows
    are dealt to no more tasks than there are rows for: a fit takes no longer
    with more shuffle partitions.
    """
    features_path = f"{run_dir(spark, 'boosted_stability_model')}/features"
    marked = TS.time_split(FE.stability_features(stability_index(spark, root)), "country", "event_date")
    fold = F.ntile(folds).over(Window.partitionBy("country", "part").orderBy("event_date")) - 1
    write_table(marked.withColumn("fold", fold.cast("int")), features_path)
    split = spark.read.parquet(features_path)
    train = split.where(F.col("part") == "train")
    tasks = -(-train.count() // BOOSTED_TASK_ROWS)
    train = train.coalesce(max(1, tasks))
    asm = VectorAssembler(inputCols=FE.STABILITY_FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="y", lossType="squared", seed=seed)
    grid = [{gbt.maxIter: t, gbt.maxDepth: d, gbt.stepSize: lr, gbt.subsamplingRate: sub,
             gbt.featureSubsetStrategy: fs, gbt.minInfoGain: g} for t, d, lr, sub, fs, g in settings or BOOSTED_SETTINGS]
    cv = CrossValidator(estimator=gbt, estimatorParamMaps=grid, foldCol="fold", numFolds=folds, seed=seed,
                        evaluator=RegressionEvaluator(labelCol="y", metricName="mse"),
                        parallelism=len(grid))
    model = cv.fit(asm.transform(train))
    best = model.bestModel
    log.info("boosted_stability_model: best maxIter=%s maxDepth=%s stepSize=%s subsampling=%s features=%s "
             "minInfoGain=%s cv mse=%s", best.getMaxIter(), best.getMaxDepth(), best.getStepSize(),
             best.getSubsamplingRate(), best.getFeatureSubsetStrategy(), best.getMinInfoGain(),
             min(model.avgMetrics))
    scored = best.transform(asm.transform(split)).select("country", "event_date", "part", F.col("y").alias("y_real"),
                                                         F.col("prediction").alias("y_pred"))
    preds = _publish_predictions(spark, scored, "boosted_stability_model")
    _log_metrics("boosted_stability_model", preds, ["part"])
    return preds
