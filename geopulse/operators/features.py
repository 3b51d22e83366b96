"""Model features of the stability and tone forecasts, and their 30-day horizons.

Stability features (16): ten cyclical calendar features (weekday Monday 0),
the target at lags 1, 7 and 30, tone at lag 1, and 7-row means of target and
tone that include the current row.  Tone features (14): the same calendar
features with weekday Sunday 1, the three target lags and a 7-row mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.calendar import CYCLICAL_COLUMNS, calendar_fields, cyclical_columns
from geopulse.operators.timeseries import backfill, lag, rolling_mean, with_position

LAG_ROLL_COLUMNS = ["y_lag1", "y_lag7", "y_lag30", "tone_lag1", "y_roll7", "tone_roll7"]
STABILITY_FEATURES = CYCLICAL_COLUMNS + LAG_ROLL_COLUMNS
TONE_FEATURES = CYCLICAL_COLUMNS + ["y_lag1", "y_lag7", "y_lag30", "y_roll7"]
# The same lags and means with plain calendar fields, which trees can split on directly.
CALENDAR_COLUMNS = ["day", "week", "month", "year", "weekday"]
PLAIN_STABILITY_FEATURES = CALENDAR_COLUMNS + LAG_ROLL_COLUMNS
HORIZON = 30


def _lag_roll(key: str, order: str, y: str = "y", tone: str = "tone_wa") -> list:
    return [lag(y, 1, key, order).alias("y_lag1"), lag(y, 7, key, order).alias("y_lag7"),
            lag(y, 30, key, order).alias("y_lag30"), lag(tone, 1, key, order).alias("tone_lag1"),
            rolling_mean(y, key, order, 7).alias("y_roll7"), rolling_mean(tone, key, order, 7).alias("tone_roll7")]


def stability_feature_frame(index: DataFrame) -> DataFrame:
    """Stability features with the target ``y`` and the day's ``tone_wa``.

    Features are computed over all index rows of a country, then every row
    with a NULL feature or target is dropped, so each country loses at least
    its first 30 rows.
    """
    base = index.select("country", "event_date", F.col("goldstein_wa").alias("y"), "tone_wa")
    feats = base.select("country", "event_date", "y", "tone_wa",
                        *cyclical_columns(F.col("event_date"), "mon0"), *_lag_roll("country", "event_date"))
    return feats.na.drop(how="any", subset=["y"] + STABILITY_FEATURES)


def stability_features(index: DataFrame) -> DataFrame:
    return stability_feature_frame(index).select("country", "event_date", "y", *STABILITY_FEATURES)


def plain_stability_features(index: DataFrame) -> DataFrame:
    """The 11 features with day, ISO week, month, year and weekday (Monday 0) as numbers; same rows as :func:`stability_features`."""
    fields = calendar_fields(F.col("event_date"), "mon0")
    return stability_feature_frame(index).select(
        "country", "event_date", "y", *[fields[name].alias(name) for name in CALENDAR_COLUMNS], *LAG_ROLL_COLUMNS)


def tone_features(daily_tone: DataFrame) -> DataFrame:
    """Tone features from a daily economic tone series (``country``, ``doc_date``, ``economic_tone``)."""
    key, order = "country", "doc_date"
    base = daily_tone.select(key, order, F.col("economic_tone").alias("y"))
    feats = base.select(key, order, "y", *cyclical_columns(F.col(order), "sun1"),
                        lag("y", 1, key, order).alias("y_lag1"), lag("y", 7, key, order).alias("y_lag7"),
                        lag("y", 30, key, order).alias("y_lag30"),
                        rolling_mean("y", key, order, 7, require_all=False).alias("y_roll7"))
    return feats.na.drop(how="any", subset=["y"] + TONE_FEATURES)


def _future_rows(last: DataFrame, horizon: int) -> DataFrame:
    """Explode each country's last row into ``horizon`` future dates with their calendar features."""
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    out = last.select("*", h).withColumn("event_date", F.date_add("event_date", F.col("horizon")))
    return out.select("*", *cyclical_columns(F.col("event_date"), "mon0"))


def _last_rows(frame: DataFrame, cols: list[str]) -> DataFrame:
    last = frame.groupBy("country").agg(F.max_by(F.struct(*cols), F.col("event_date")).alias("__l"))
    return last.select("country", "__l.*")


FUTURE_COLUMNS = ["country", "event_date", "horizon"] + STABILITY_FEATURES


def hold_future_features(frame: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Every lag holds the last observed value; rolling means hold their last value."""
    last = _last_rows(frame, ["event_date", "y", "tone_wa", "y_roll7", "tone_roll7"])
    held = last.select("country", "event_date", F.col("y").alias("y_lag1"), F.col("y").alias("y_lag7"),
                       F.col("y").alias("y_lag30"), F.col("tone_wa").alias("tone_lag1"), "y_roll7", "tone_roll7")
    return _future_rows(held, horizon).select(*FUTURE_COLUMNS).withColumn("horizon", F.col("horizon").cast("int"))


def frozen_lag_future_features(frame: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Each lag and rolling feature keeps its value from the last feature row."""
    last = _last_rows(frame, ["event_date"] + LAG_ROLL_COLUMNS)
    return _future_rows(last, horizon).select(*FUTURE_COLUMNS).withColumn("horizon", F.col("horizon").cast("int"))


def replay_future_features(frame: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The production horizon: future day i replays position n - horizon + i of the trimmed series.

    Lags and rolling means are recomputed on the trimmed series (the feature
    rows), NULLs are back-filled from later rows, and calendar features
    advance with the future date.  Countries with fewer than ``horizon + 1``
    rows give no rows.
    """
    key, order = "country", "event_date"
    base = with_position(frame.select(key, order, "y", "tone_wa"), key, order, "__pos", "__n")
    base = base.where(F.col("__n") >= horizon + 1)
    re = base.select(key, order, "__pos", "__n", *_lag_roll(key, order))
    filled = re.select(key, order, "__pos", "__n", *[backfill(c, key, order).alias(c) for c in LAG_ROLL_COLUMNS],
                       F.max(order).over(_country()).alias("__last"))
    tail = filled.where(F.col("__pos") > F.col("__n") - horizon)
    tail = tail.select(key, (F.col("__pos") - (F.col("__n") - horizon)).cast("int").alias("horizon"),
                       F.col("__last").alias(order), *LAG_ROLL_COLUMNS)
    out = tail.withColumn(order, F.date_add(order, F.col("horizon")))
    return out.select("*", *cyclical_columns(F.col(order), "mon0")).select(*FUTURE_COLUMNS)


def _country() -> Window:
    return Window.partitionBy("country")
