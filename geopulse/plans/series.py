"""Jobs over the daily stability index: calendar and model features, horizons, slices and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.calendar import calendar_fields, cyclical
from geopulse.operators import autocorr as AC
from geopulse.operators import features as FE
from geopulse.operators import timeseries as TS
from geopulse.operators.joins import series_by_name, with_country_lookup
from geopulse.operators.select import last_days
from geopulse.plans.common import stability_index
from geopulse.schemas import INDEX_SCHEMA
from geopulse.session import run_dir
from geopulse.sources.csv_io import read_csv, write_csv
from geopulse.sources.tables import read_country_codes

# The dashboards' reference day when none is given.
AS_OF = "2024-08-01"


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar fields and cyclical encodings of every index day, under both weekday conventions."""
    days = stability_index(spark, root).select("event_date").distinct()
    d = F.col("event_date")
    f = calendar_fields(d, "mon0")
    cols = [f["day"].alias("day"), f["week"].alias("week"), f["month"].alias("month"), f["year"].alias("year"),
            f["weekday"].alias("weekday_mon0"), F.dayofweek(d).alias("weekday_sun1")]
    out = days.select("event_date", *cols)
    cyc = []
    for name, period in [("day", 31), ("week", 52), ("month", 12), ("year", 10), ("weekday_mon0", 7)]:
        s, c = cyclical(F.col(name), period)
        label = "weekday" if name == "weekday_mon0" else name
        cyc += [s.alias(f"{label}_sin"), c.alias(f"{label}_cos")]
    return out.select("*", *cyc)


def stability_features(spark: SparkSession, root: str) -> DataFrame:
    """The 16 stability-model features with the target, per country and day."""
    return FE.stability_features(stability_index(spark, root))


def time_split_rows(spark: SparkSession, root: str, test_fraction: float = 0.2) -> DataFrame:
    """Each country's latest fifth of feature rows is the test set."""
    feats = FE.stability_features(stability_index(spark, root)).select("country", "event_date")
    return TS.time_split(feats, "country", "event_date", test_fraction)


def replay_future_features(spark: SparkSession, root: str, horizon: int = FE.HORIZON) -> DataFrame:
    return FE.replay_future_features(FE.stability_feature_frame(stability_index(spark, root)), horizon)


def hold_future_features(spark: SparkSession, root: str, horizon: int = FE.HORIZON) -> DataFrame:
    return FE.hold_future_features(FE.stability_feature_frame(stability_index(spark, root)), horizon)


def frozen_lag_future_features(spark: SparkSession, root: str, horizon: int = FE.HORIZON) -> DataFrame:
    return FE.frozen_lag_future_features(FE.stability_feature_frame(stability_index(spark, root)), horizon)


def future_date_grid(spark: SparkSession, root: str, horizon: int = FE.HORIZON) -> DataFrame:
    """The ``horizon`` calendar days after each country's last index date."""
    return TS.future_dates(stability_index(spark, root), "country", "event_date", horizon) \
             .select("country", "horizon", "event_date")


def series_slice(spark: SparkSession, root: str, start: int = -30, length: int = 30) -> DataFrame:
    """A positional slice of each country's date-ordered index series (default: its last 30 rows)."""
    s = TS.ordered_slice(stability_index(spark, root), "country", "event_date", start, length)
    return s.select("country", F.col("position").cast("int"), "event_date", "goldstein_wa", "tone_wa")


def series_tail_stats(spark: SparkSession, root: str) -> DataFrame:
    """Last date and value of each country's series and the means of its last 7 and 30 rows."""
    return TS.tail_stats(stability_index(spark, root), "country", "event_date", "goldstein_wa")


def log_difference_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Log differences of each country's series and the levels rebuilt from them."""
    return TS.log_difference(stability_index(spark, root), "country", "event_date", "goldstein_wa") \
             .select("country", "event_date", "x", "lx", "d", "level")


def last_seven_days(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Index rows of the seven days ending on ``as_of``."""
    return last_days(stability_index(spark, root), "event_date", as_of, 7)


def series_by_country_name(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Index series of the countries requested by name, ignoring case and outer spaces."""
    req = spark.createDataFrame([(n,) for n in names], "name string")
    out = series_by_name(stability_index(spark, root), req, read_country_codes(spark, root))
    return out.select("name", "country", "event_date", "goldstein_wa", "tone_wa")


def index_with_country_names(spark: SparkSession, root: str) -> DataFrame:
    """Index rows with the country's name and ISO-3 code."""
    out = with_country_lookup(stability_index(spark, root), read_country_codes(spark, root))
    return out.select("event_date", "country", "country_name", "iso3", "goldstein_wa", "tone_wa")


def autocorrelation(spark: SparkSession, root: str, lags: int = 20) -> DataFrame:
    """Autocorrelation of each country's stability series at lags 1..20 with its band."""
    return AC.acf(stability_index(spark, root), "country", "event_date", "goldstein_wa", lags)


def partial_autocorrelation(spark: SparkSession, root: str, lags: int = 20) -> DataFrame:
    """Partial autocorrelation of each country's stability series at lags 1..20."""
    return AC.pacf(stability_index(spark, root), "country", "event_date", "goldstein_wa", lags)


def arma_by_country(spark: SparkSession, root: str, min_rows: int = 20) -> DataFrame:
    """ARMA(1,1) with a constant fitted to each country's log-differenced series."""
    ld = TS.log_difference(stability_index(spark, root), "country", "event_date", "goldstein_wa")
    return AC.arma_by_key(ld, "country", "event_date", "d", "lx", min_rows)


def gold_csv_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the index as CSV with a header and read it back with the fixed index schema."""
    out = out or f"{run_dir(spark, 'gold_csv_round_trip')}/index_csv"
    write_csv(stability_index(spark, root), out)
    return read_csv(spark, out, INDEX_SCHEMA, header=True, multi_line=False)


def serving_table_round_trip(spark: SparkSession, root: str, country: str = "US", url: str | None = None,
                             table: str = "stability_index", properties: dict | None = None) -> DataFrame:
    """Publish the index to a serving database table and read one country back, filtered by the database.

    ``url`` names the database; without one an in-process Derby database is
    used, which only this driver process can see (local sessions only).
    """
    from geopulse.sources.jdbc import read_jdbc, serving_url, write_jdbc
    url = serving_url(spark, url)
    if url is None:
        raise ValueError("serving_table_round_trip needs a database url on a cluster")
    props = properties or {}
    write_jdbc(stability_index(spark, root), url, table, "overwrite", props)
    back = read_jdbc(spark, url, table, props)
    return back.where(F.col("country") == F.lit(country)).select(
        F.col("event_date").cast("date"), "country", "goldstein_wa", "tone_wa")
