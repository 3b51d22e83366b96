"""The daily run: land yesterday's archives, rebuild silver and gold, refit forecasts, raise alerts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.operators import alerts as AL
from geopulse.operators import events as E
from geopulse.operators import features as FE
from geopulse.operators.joins import with_country_lookup
from geopulse.plans.common import document_countries
from geopulse.plans.forecasts import STABILITY_PARAMS, stability_forecast_rows
from geopulse.plans.ingest import (land_archives, load_archived_events, read_archives, read_event_table, report_checksums,
                                   start_event_table)
from geopulse.schemas import INDEX_SCHEMA, SILVER_EVENT_SCHEMA
from geopulse.session import run_dir
from geopulse.sources import archives as AR
from geopulse.sources.csv_io import write_csv
from geopulse.sources.tables import read_country_codes, read_events, read_table, write_table

log = logging.getLogger("geopulse")


def daily_refresh(spark: SparkSession, root: str, run_date: str | None = None, out: str | None = None,
                  event_table: str | None = None) -> DataFrame:
    """Run the whole daily refresh and return the alerts it raises.

    1. Land the archives of the day before ``run_date`` (default: the latest
       landing day), report their status and checksums, and bring the event
       table up to date from them.  ``event_table`` is the table that a former
       run left; by default a new one starts from ``news_events``.
    2. Rebuild the country table, silver events (partitioned by day) and the
       gold index (table and CSV export).
    3. Refit every country's forest and publish one prediction table.
    4. Raise future alerts (predictions after ``run_date``) and past alerts
       (actuals up to ``run_date``) on the published predictions, with the
       countries' names.

    Each stage reads the table the previous one wrote.
    """
    out = out or run_dir(spark, "daily_refresh")
    archives = read_archives(spark, root)
    if run_date is None:
        run_date = archives.select(F.max(AR.utc_date(F.col("landed_at")))).first()[0]
    run_day = F.lit(str(run_date)).cast("date")
    names = AR.daily_manifest(archives.select(AR.utc_date(F.col("landed_at")).alias("run_date")).distinct()
                              .where(F.col("run_date") == run_day), archives)
    wanted = archives.join(names.where("landed").select("file_name"), "file_name", "left_semi")
    if event_table is None:
        event_table = f"{out}/events"
        start_event_table(read_events(spark, root), event_table)
    report_checksums(wanted, read_table(spark, root, "feed_files"))
    others = land_archives(wanted.where("feed <> 'events'"), f"{out}/raw")
    status = load_archived_events(spark, event_table, wanted, f"{out}/raw").unionByName(others).collect()
    log.info("daily_refresh: landed %s", [(r["file_name"], r["status"]) for r in status])
    events = read_event_table(spark, event_table)

    countries = f"{out}/countries"
    write_table(document_countries(spark, root).coalesce(1), countries)
    allowed = spark.read.parquet(countries)
    write_table(E.events_silver(events, allowed), f"{out}/silver",
                partition_by=["event_date"])
    silver = spark.read.schema(SILVER_EVENT_SCHEMA).parquet(f"{out}/silver")
    write_table(E.daily_index(E.clean_events(silver)), f"{out}/gold")
    gold = spark.read.schema(INDEX_SCHEMA).parquet(f"{out}/gold")
    write_csv(gold, f"{out}/gold_csv")

    write_table(stability_forecast_rows(FE.stability_feature_frame(gold), STABILITY_PARAMS), f"{out}/predictions")
    preds = spark.read.parquet(f"{out}/predictions")
    for r in preds.where(F.col("status") != "ok").select("country", "status").collect():
        log.warning("daily_refresh: country %s %s", r["country"], r["status"])
    preds = preds.where(F.col("status") == "ok").select("country", "event_date", "y_real", "y_pred")

    future = AL.future_alerts(preds, run_date).select(
        "country", "event_date", F.lit("future").alias("kind"), F.col("y_pred").alias("value"), "threshold")
    past = AL.past_alerts(preds, run_date).select(
        "country", "event_date", F.lit("past").alias("kind"), F.col("y_real").alias("value"), "threshold")
    alerts = with_country_lookup(future.unionByName(past), read_country_codes(spark, root))
    write_table(alerts.select("country", "country_name", "event_date", "kind", "value", "threshold"), f"{out}/alerts")
    return spark.read.parquet(f"{out}/alerts")
