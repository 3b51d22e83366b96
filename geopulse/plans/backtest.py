"""Backtests: what the stability forecast would have said, and how its warnings fared."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.operators import features as FE
from geopulse.operators.alerts import FUTURE_FRACTION, PAST_FRACTION, threshold_expr
from geopulse.operators.forest import ForestParams, key_seed
from geopulse.operators.grouped import STATUS
from geopulse.plans.common import stability_index
from geopulse.plans.forecasts import MIN_FEATURE_ROWS, STABILITY_PARAMS, stability_forecast_rows
from geopulse.session import run_dir
from geopulse.sources.tables import write_table

log = logging.getLogger("geopulse")

# Parts a country from an origin in the name of one series.
_MARK = "@"


def _series_seed(series: str) -> int:
    return key_seed(series.rsplit(_MARK, 1)[0])


def histories(frame: DataFrame, last_day: DataFrame) -> DataFrame:
    """Each country's feature rows once per origin: those dated before it, with ``origin`` and ``history_rows``.

    An origin is the first day of a month that has enough feature rows before
    it, up to the country's ``last_day``.  A country has one row per day, so
    this stays a table of days times months.
    """
    months = F.expr("explode(sequence(add_months(trunc(event_date, 'MM'), 1), last_day, interval 1 month))")
    later = frame.join(last_day, "country").where("add_months(trunc(event_date, 'MM'), 1) <= last_day")
    repeated = later.withColumn("origin", months).drop("last_day")
    enough = repeated.groupBy("country", "origin").agg(F.count("*").alias("history_rows")).where(
        F.col("history_rows") >= MIN_FEATURE_ROWS)
    return repeated.join(enough, ["country", "origin"])


def rolling_forecasts(spark: SparkSession, index: DataFrame, out: str, params: ForestParams = STABILITY_PARAMS) -> DataFrame:
    """Refit every country's forest at each origin and write all its predictions.

    Returns ``country, origin, history_rows, event_date, part, y_pred, actual``.
    ``actual`` is the index value of a future day on or after the origin; days
    without one are not scored.  Series that were skipped or failed are logged.
    """
    last_day = index.groupBy("country").agg(F.max("event_date").alias("last_day"))
    write_table(histories(FE.stability_feature_frame(index), last_day), f"{out}/histories")
    past = spark.read.parquet(f"{out}/histories")
    series = F.concat_ws(_MARK, "country", "origin")
    frame = past.withColumn("country", series).drop("origin", "history_rows")
    write_table(stability_forecast_rows(frame, params, seed_of=_series_seed), f"{out}/forecasts")
    rows = spark.read.parquet(f"{out}/forecasts").withColumnRenamed("country", "series")
    short = index.select("country").distinct().join(past.select("country").distinct(), "country", "left_anti").select(
        F.col("country").alias("series"), F.lit("skipped: no month with enough feature rows before it").alias(STATUS))
    for r in rows.where(F.col(STATUS) != "ok").select("series", STATUS).unionByName(short).collect():
        log.warning("backtest: %s %s", r["series"], r[STATUS])
    origins = past.select("country", "origin", "history_rows", series.alias("series")).distinct()
    actual = index.select("country", "event_date", F.col("goldstein_wa").alias("value"))
    return (rows.where(F.col(STATUS) == "ok").join(origins, "series").join(actual, ["country", "event_date"], "left")
            .select("country", "origin", "history_rows", "event_date", "part", "y_pred",
                    F.when((F.col("part") == "future") & (F.col("event_date") >= F.col("origin")), F.col("value")).alias("actual")))


def _written_index(spark: SparkSession, root: str, out: str) -> DataFrame:
    write_table(stability_index(spark, root), f"{out}/index")
    return spark.read.parquet(f"{out}/index")


def forecast_backtest(spark: SparkSession, root: str, params: ForestParams = STABILITY_PARAMS) -> DataFrame:
    """Error of each country's forecast at the start of every month, refitted on what was known by then."""
    out = run_dir(spark, "forecast_backtest")
    scored = rolling_forecasts(spark, _written_index(spark, root, out), out, params).where("actual is not null")
    error = F.col("y_pred") - F.col("actual")
    return scored.groupBy("country", "origin", "history_rows").agg(
        F.count("*").alias("days"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"))


def alert_hit_rate(spark: SparkSession, root: str, params: ForestParams = STABILITY_PARAMS) -> DataFrame:
    """Per country, how many early warnings came true and how many bad days they missed.

    A warning is a scored day predicted below the alert threshold of its own
    forecast; a bad day's actual value lies below the threshold of the whole index.
    """
    out = run_dir(spark, "alert_hit_rate")
    index = _written_index(spark, root, out)
    forecasts = rolling_forecasts(spark, index, out, params)
    warn = forecasts.groupBy("country", "origin").agg(
        threshold_expr(F.avg("y_pred"), F.min("y_pred"), FUTURE_FRACTION).alias("warn_below"))
    low = index.groupBy("country").agg(
        threshold_expr(F.avg("goldstein_wa"), F.min("goldstein_wa"), PAST_FRACTION).alias("low_below"))
    days = forecasts.where("actual is not null").join(warn, ["country", "origin"]).join(low, "country")
    is_alert, is_low = F.col("y_pred") < F.col("warn_below"), F.col("actual") < F.col("low_below")
    counts = days.groupBy("country").agg(F.count("*").alias("days"), F.count_if(is_low).alias("low_days"),
                                         F.count_if(is_alert).alias("alerts"), F.count_if(is_alert & is_low).alias("hits"))
    return counts.select("*", F.try_divide("hits", "alerts").alias("precision"), F.try_divide("hits", "low_days").alias("recall"))
