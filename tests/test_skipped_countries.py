"""Forecasts report every country that they skip, also one without a single feature row."""

import datetime as dt
import os

from pyspark.sql import functions as F

from geopulse.operators import features
from geopulse.operators.forest import ForestParams
from geopulse.plans import forecasts
from geopulse.plans.common import stability_index

SMALL = ForestParams(n_trees=3, max_depth=2, min_samples_leaf=6, min_samples_split=30, max_features="all")


def countries(df):
    return {r.country for r in df.select("country").distinct().collect()}


def test_every_country_of_the_index_is_reported(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    found = forecasts.stability_forecast(spark, root, SMALL, out=f"{scratch}/stability")
    written = spark.read.parquet(f"{scratch}/stability")
    assert countries(written) == countries(stability_index(spark, root))
    assert countries(found).isdisjoint(countries(written.where("status <> 'ok'")))


def test_every_country_with_a_tone_is_reported(spark, scratch):
    days = spark.range(80).select(F.expr("date_add(date'2024-01-01', cast(id as int))").alias("doc_date"), F.sin("id").alias("economic_tone"))
    tone = days.withColumn("country", F.lit("AA")).unionByName(days.limit(2).withColumn("country", F.lit("BB")))
    forecasts.tone_forecast_from(spark, tone, SMALL, out=f"{scratch}/tone")
    assert countries(spark.read.parquet(f"{scratch}/tone")) == {"AA", "BB"}


def test_countries_below_the_document_limit_are_skipped(spark, scratch):
    days = spark.range(400).select(F.expr("date_add(date'2024-01-01', cast(id as int))").alias("doc_date"), F.sin("id").alias("economic_tone"))
    tone = days.select("*", F.lit("AA").alias("country"), F.lit(20).alias("docs")).unionByName(
        days.select("*", F.lit("BB").alias("country"), F.lit(2).alias("docs")))
    found = forecasts.tone_forecast_from(spark, tone, SMALL, out=f"{scratch}/tone", min_documents=1000)
    assert countries(found) == {"AA"}
    skipped = spark.read.parquet(f"{scratch}/tone").where("country = 'BB'").collect()
    assert [r.status for r in skipped] == ["skipped: 800 documents"]


def test_plain_calendar_features(spark):
    index = spark.range(40).select(F.lit("AA").alias("country"), F.expr("date_add(date'2024-01-01', cast(id as int))").alias("event_date"),
                                   F.col("id").cast("double").alias("goldstein_wa"), (-F.col("id")).cast("double").alias("tone_wa"))
    rows = features.plain_stability_features(index).orderBy("event_date").collect()
    assert len(features.PLAIN_STABILITY_FEATURES) == 11 and len(rows) == features.stability_features(index).count() == 10
    # 31 January 2024 was a Wednesday in ISO week 5.
    assert rows[0].asDict() == {"country": "AA", "event_date": dt.date(2024, 1, 31), "y": 30.0, "day": 31, "week": 5, "month": 1, "year": 2024,
                                "weekday": 2, "y_lag1": 29.0, "y_lag7": 23.0, "y_lag30": 0.0, "tone_lag1": -29.0, "y_roll7": 27.0, "tone_roll7": -27.0}
