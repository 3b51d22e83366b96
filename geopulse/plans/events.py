"""Event jobs: silver and gold layers, validation, lookups and profiles of the event table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.functions.parse import parse_date
from geopulse.operators import events as E
from geopulse.operators import profile as PR
from geopulse.operators.aggregate import ranked, rank_by_mean, top_k, value_counts, weighted_mean
from geopulse.operators.documents import stack_counts
from geopulse.operators.joins import describe_codes
from geopulse.plans.common import document_countries, silver_events
from geopulse.schemas import EVENT_COLUMNS, EVENT_MEASURES, INDEX_SCHEMA, SILVER_EVENT_SCHEMA
from geopulse.session import run_dir
from geopulse.sources.csv_io import write_csv
from geopulse.sources.tables import read_event_codes, read_events, write_table

log = logging.getLogger("geopulse")


def events_silver(spark: SparkSession, root: str, out: str | None = None,
                  countries: DataFrame | None = None) -> DataFrame:
    """Bronze to silver: write the silver event table partitioned by event day and return it.

    The table is overwritten.  ``event_date`` is a real date column and the
    partition key, so later jobs that filter on it read only those days.
    ``countries`` is the table ``top_document_countries`` wrote (computed
    here when not given).
    """
    out = out or f"{run_dir(spark, 'events_silver')}/silver_events"
    silver = silver_events(spark, root, countries=countries)
    write_table(silver, out, partition_by=["event_date"])
    return spark.read.schema(SILVER_EVENT_SCHEMA).parquet(out)


def daily_stability_index(spark: SparkSession, root: str, out: str | None = None,
                          countries: DataFrame | None = None) -> DataFrame:
    """Silver to gold: the mention-weighted daily stability index per country.

    Writes the clean events table, then the index as a table and as CSV with
    a header, and returns the index table.  The index is computed from the
    written clean table, which holds only the six columns it needs.
    """
    out = out or run_dir(spark, "daily_stability_index")
    clean = E.clean_events(silver_events(spark, root, countries=countries))
    write_table(clean, f"{out}/clean_events")
    index = E.daily_index(spark.read.parquet(f"{out}/clean_events"))
    write_table(index, f"{out}/index")
    table = spark.read.schema(INDEX_SCHEMA).parquet(f"{out}/index")
    write_csv(table, f"{out}/index_csv")
    return table


def events_drop_report(spark: SparkSession, root: str) -> DataFrame:
    """How many raw event rows each silver or gold rule removes, and how many of them are re-sends.

    Fails when no row is kept, since an empty gold layer means the inputs or
    the country list are broken.
    """
    reasons = E.event_drop_reasons(read_events(spark, root), document_countries(spark, root))
    per_id = reasons.groupBy("reason", "GLOBALEVENTID").agg(F.count(F.lit(1)).alias("c"))
    aggs = []
    for r in E.EVENT_DROP_REASONS:
        hit = F.col("reason") == F.lit(r)
        aggs += [F.coalesce(F.sum(F.when(hit, F.col("c"))), F.lit(0)).alias(f"{r}__rows"),
                 F.coalesce(F.sum(F.when(hit, F.col("c") - 1)), F.lit(0)).alias(f"{r}__resent_copies")]
    report = stack_counts(per_id.agg(*aggs), E.EVENT_DROP_REASONS, "reason", ["rows", "resent_copies"])
    rows = report.collect()
    kept = next(r["rows"] for r in rows if r["reason"] == "kept")
    if kept == 0:
        raise RuntimeError("events drop report: no event row survives the silver and gold rules")
    log.info("events drop report: %s", {r["reason"]: r["rows"] for r in rows})
    return spark.createDataFrame(rows, "reason string, rows bigint, resent_copies bigint")


def events_with_code_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Every event with the code-book description of its full, base and root event code."""
    events = read_events(spark, root).select("GLOBALEVENTID", "EventCode", "EventBaseCode", "EventRootCode")
    out = describe_codes(events, read_event_codes(spark, root),
                         {"event_desc": "EventCode", "base_desc": "EventBaseCode", "root_desc": "EventRootCode"})
    return out.select("GLOBALEVENTID", "EventCode", "event_desc", "base_desc", "root_desc")


def root_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each event root code, its share of all rows and its description."""
    counts = value_counts(read_events(spark, root), "EventRootCode", "events")
    total = F.sum("events").over(_whole())
    shares = counts.select(F.col("EventRootCode").alias("root_code"), "events",
                           (F.lit(100.0) * F.col("events") / total).alias("share"))
    return describe_codes(shares, read_event_codes(spark, root), {"description": "root_code"})


def _whole() -> Window:
    # A window over the whole (small, aggregated) frame, for totals of a frequency table.
    return Window.partitionBy()


def top_event_codes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent event codes, ranked, with their descriptions."""
    top = top_k(read_events(spark, root), "EventCode", k, count_name="events", key_name="event_code")
    rk = ranked(top, [F.col("events").desc(), F.col("event_code").asc()])
    out = describe_codes(rk, read_event_codes(spark, root), {"description": "event_code"})
    return out.select(F.col("rank").cast("int"), "event_code", "events", "description")


def actor_country_ranking(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` actor countries with the highest mean Goldstein score."""
    r = rank_by_mean(read_events(spark, root), "Actor1CountryCode", "GoldsteinScale", k,
                     mean_name="mean_goldstein", count_name="events")
    return r.select(F.col("rank").cast("int"), F.col("Actor1CountryCode").alias("actor_country"),
                    "mean_goldstein", "events")


def actor_instability_index(spark: SparkSession, root: str) -> DataFrame:
    """Article-weighted mean Goldstein score and tone per actor country and day (no date cutoff)."""
    e = read_events(spark, root).select(parse_date("SQLDATE").alias("event_date"),
                                        F.col("Actor1CountryCode").alias("actor_country"),
                                        "GoldsteinScale", "AvgTone", "NumArticles")
    e = e.na.drop(how="any")
    return weighted_mean(e, ["event_date", "actor_country"],
                         {"goldstein_wa": "GoldsteinScale", "tone_wa": "AvgTone"}, "NumArticles",
                         weight_total="articles")


# Event columns whose cardinality the key profile reports.
KEY_EVENT_COLUMNS = ["GLOBALEVENTID", "SQLDATE", "DATEADDED", "EventCode", "EventRootCode",
                     "Actor1CountryCode", "ActionGeo_CountryCode"]


def distinct_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, non-NULL rows and distinct values of the key event columns."""
    return PR.cardinality(read_events(spark, root), KEY_EVENT_COLUMNS)


def event_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count and percentage of every raw event column, with its feed position."""
    return PR.null_profile(read_events(spark, root), EVENT_COLUMNS, with_position=True) \
             .select("column_name", F.col("position").cast("int"), "nulls", "pct")


def event_measure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of the numeric event measures."""
    return PR.describe(read_events(spark, root), EVENT_MEASURES)


# Bin counts of the event measure histograms.
HISTOGRAM_BINS = {"GoldsteinScale": 20, "AvgTone": 40}


def measure_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histograms of the Goldstein score and the average tone."""
    return PR.histogram(read_events(spark, root), HISTOGRAM_BINS) \
             .select("measure", F.col("bin").cast("int"), "lower", "upper", "count")


def tone_density(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of event tone on an even grid."""
    return PR.density(read_events(spark, root), "AvgTone", points)


def measure_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations among the five numeric event measures, all ordered pairs."""
    return PR.correlations(read_events(spark, root), EVENT_MEASURES)


def approx_tone_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of event tone per location country."""
    q = PR.approx_quantiles(read_events(spark, root), "ActionGeo_CountryCode", "AvgTone", [0.25, 0.5, 0.75])
    return q.select(F.col("ActionGeo_CountryCode").alias("country"), "n",
                    F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75"))


def clean_code_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Code-book descriptions normalised to lower-case letters and single spaces."""
    from geopulse.functions.text import clean_text
    return read_event_codes(spark, root).select("code", clean_text("description").alias("clean"))
