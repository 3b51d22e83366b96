"""Event operators: silver filter, clean events and the daily stability index."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.parse import parse_date
from geopulse.operators.aggregate import weighted_mean
from geopulse.operators.joins import keep_keys
from geopulse.operators.select import as_date, compact_date_floor

# Events are kept when dated strictly after this day.
EVENT_CUTOFF = "2023-08-13"

# Inputs of the index that must all be present for an event to count.
INDEX_INPUTS = ["country", "GoldsteinScale", "AvgTone", "NumMentions"]


def events_silver(events: DataFrame, allowed: DataFrame, cutoff: str | _dt.date = EVENT_CUTOFF,
                  bounded: bool = True) -> DataFrame:
    """Events located in an allowed country and dated strictly after ``cutoff``.

    Adds the typed ``event_date``; malformed event days are dropped.  All
    feed columns pass unchanged and re-sent copies stay.  ``allowed`` is a
    bounded country list (a top-k), so it is broadcast into a semi join.
    """
    dated = events.where(compact_date_floor("SQLDATE", cutoff)) \
                  .select("*", parse_date("SQLDATE").alias("event_date"))
    recent = dated.where(F.col("event_date") > as_date(cutoff))
    return keep_keys(recent, allowed, "ActionGeo_CountryCode", allowed_key="country", bounded=bounded)


def clean_events(silver: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The columns the index needs, and those of ``keep``, with incomplete rows removed."""
    cols = silver.select(
        "event_date",
        F.col("Actor1CountryCode").alias("actor_country"),
        F.col("ActionGeo_CountryCode").alias("country"),
        "NumMentions", "GoldsteinScale", "AvgTone", *(keep or []))
    return cols.na.drop(how="any", subset=INDEX_INPUTS)


def daily_index(clean: DataFrame, also: list[Column] | None = None) -> DataFrame:
    """Per day and country, the mention-weighted mean Goldstein score and tone, and the aggregates of ``also``."""
    return weighted_mean(clean, ["event_date", "country"],
                         {"goldstein_wa": "GoldsteinScale", "tone_wa": "AvgTone"}, "NumMentions", also=also)


# Reasons a raw event row leaves the silver and gold jobs, in the order the rules apply.
EVENT_DROP_REASONS = ["malformed_date", "country_not_allowed", "before_cutoff", "incomplete", "kept"]


def event_drop_reasons(events: DataFrame, allowed: DataFrame, cutoff: str | _dt.date = EVENT_CUTOFF) -> DataFrame:
    """Each raw event row's id with the first silver or gold rule it fails."""
    ok = F.broadcast(allowed.select(F.col("country").alias("__c")).distinct()
                     .withColumn("__allowed", F.lit(True)))
    e = events.select("GLOBALEVENTID", parse_date("SQLDATE").alias("event_date"),
                      "ActionGeo_CountryCode", "GoldsteinScale", "AvgTone", "NumMentions")
    e = e.join(ok, e["ActionGeo_CountryCode"] == F.col("__c"), "left")
    reason = (F.when(F.col("event_date").isNull(), "malformed_date")
               .when(F.col("__allowed").isNull(), "country_not_allowed")
               .when(F.col("event_date") <= as_date(cutoff), "before_cutoff")
               .when(F.col("GoldsteinScale").isNull() | F.col("AvgTone").isNull()
                     | F.col("NumMentions").isNull(), "incomplete")
               .otherwise("kept"))
    return e.select("GLOBALEVENTID", reason.alias("reason"))
