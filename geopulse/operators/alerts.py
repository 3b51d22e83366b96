"""Threshold alerts and dashboard queries over a prediction table.

A prediction table has one row per (country, event_date) with the observed
value ``y_real`` (NULL in the future) and the prediction ``y_pred``.  Every
query answers for all countries at once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.operators.joins import with_country_lookup
from geopulse.operators.select import as_date
from geopulse.operators.timeseries import first_per_day

# Fractions the dashboards draw: future alerts, a middle line, past alerts.
FUTURE_FRACTION = 0.3
MIDDLE_FRACTION = 0.5
PAST_FRACTION = 0.7


def threshold_expr(mean: F.Column, low: F.Column, fraction: float) -> F.Column:
    """mean - fraction * (mean - minimum)."""
    return mean - F.lit(fraction) * (mean - low)


def thresholds(df: DataFrame, key: str, columns: list[str], fractions: list[float]) -> DataFrame:
    """Per key, column and fraction: mean - f * (mean - min) over the key's whole series.

    NULL when the column has no value for the key.
    """
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__m"), F.min(c).alias(f"{c}__lo")]
    stats = df.groupBy(key).agg(*aggs)
    rows = [F.struct(F.lit(c).alias("measure"), F.lit(float(f)).alias("fraction"),
                     threshold_expr(F.col(f"{c}__m"), F.col(f"{c}__lo"), f).alias("threshold"))
            for c in columns for f in fractions]
    return stats.select(key, F.explode(F.array(*rows)).alias("t")).select(key, "t.*")


def with_threshold(df: DataFrame, key: str, col: str, fraction: float, name: str = "threshold") -> DataFrame:
    """Attach the key's threshold of ``col`` to every row (a window over the key's series)."""
    w = Window.partitionBy(key)
    return df.withColumn(name, threshold_expr(F.avg(col).over(w), F.min(col).over(w), fraction))


def future_alerts(preds: DataFrame, as_of: str | _dt.date, fraction: float = FUTURE_FRACTION) -> DataFrame:
    """Days after ``as_of`` whose prediction is strictly below the country's prediction threshold.

    One alert per country and day, using the day's first non-NULL prediction.
    """
    t = with_threshold(preds, "country", "y_pred", fraction)
    day = first_per_day(t, ["country", "event_date"], "event_date", ["y_pred", "threshold"])
    return (day.where((F.col("event_date") > as_date(as_of)) & (F.col("y_pred") < F.col("threshold")))
               .select("country", "event_date", "y_pred", "threshold"))


def past_alerts(preds: DataFrame, as_of: str | _dt.date, fraction: float = PAST_FRACTION) -> DataFrame:
    """Days up to and including ``as_of`` whose actual value is strictly below the actual-value threshold."""
    t = with_threshold(preds, "country", "y_real", fraction)
    day = first_per_day(t, ["country", "event_date"], "event_date", ["y_real", "threshold"])
    return (day.where((F.col("event_date") <= as_date(as_of)) & (F.col("y_real") < F.col("threshold")))
               .select("country", "event_date", "y_real", "threshold"))


def series_view(preds: DataFrame, countries: DataFrame) -> DataFrame:
    """Actual and predicted values with the country name and both threshold lines."""
    t = with_threshold(preds, "country", "y_pred", FUTURE_FRACTION, "pred_threshold")
    t = with_threshold(t, "country", "y_real", PAST_FRACTION, "real_threshold")
    named = with_country_lookup(t, countries)
    return named.select("country", "country_name", "event_date", "y_real", "y_pred", "pred_threshold",
                        "real_threshold")


def map_snapshot(preds: DataFrame, countries: DataFrame, on_date: str | _dt.date,
                 measure: str = "y_pred") -> DataFrame:
    """Each country's value of ``measure`` on ``on_date``, keyed by its ISO-3 code."""
    if measure not in ("y_pred", "y_real"):
        raise ValueError("measure must be 'y_pred' or 'y_real'")
    day = preds.where(F.col("event_date") == as_date(on_date)).select("country", F.col(measure).alias("value"))
    return with_country_lookup(day, countries).select("country", "iso3", "value")


def regression_metrics(df: DataFrame, keys: list[str], actual: str = "y_real", predicted: str = "y_pred") -> DataFrame:
    """n, MSE, RMSE, MAE and R-squared per group over rows where both values are present."""
    d = df.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    err = F.col(predicted) - F.col(actual)
    g = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                             F.avg(F.abs(err)).alias("mae"), F.sum(err * err).alias("__sse"),
                             F.var_pop(actual).alias("__var"))
    sst = F.col("__var") * F.col("n")  # exactly 0 for a constant series, where R-squared is undefined
    return g.select(*keys, "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
                    F.when(sst != 0, F.lit(1.0) - F.col("__sse") / sst).alias("r2"))


def stack_predictions(train: DataFrame, test: DataFrame, future: DataFrame,
                      key: str = "country", date: str = "event_date") -> DataFrame:
    """One prediction table ``(key, date, part, y_pred, y_real)``; future rows have no ``y_real``."""
    cols = [key, date, "y_pred", "y_real"]
    fut = future.select(key, date, "y_pred").withColumn("y_real", F.lit(None).cast("double"))
    return (train.select(*cols).withColumn("part", F.lit("train"))
                 .unionByName(test.select(*cols).withColumn("part", F.lit("test")))
                 .unionByName(fut.select(*cols).withColumn("part", F.lit("future")))
                 .select(key, date, "part", "y_pred", "y_real"))


def history_with_forecast(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """Observed rows followed by forecast rows in one dated series; absent columns stay NULL."""
    return (history.withColumn("kind", F.lit("actual"))
                   .unionByName(forecast.withColumn("kind", F.lit("forecast")), allowMissingColumns=True))
