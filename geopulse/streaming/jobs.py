"""Streaming jobs: archive ingest, incremental silver events and the live daily index."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from geopulse.operators import events as E
from geopulse.schemas import INDEX_SCHEMA
from geopulse.session import ship_package
from geopulse.sources.landing import land_members
from geopulse.streaming.sinks import merge_into_partitions

INGEST_SCHEMA = "file_name string, feed string, landed_at timestamp, member string, status string, lines bigint"


def _run(writer, available_now: bool) -> StreamingQuery:
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q


def _first_landing(key: tuple, landings: Iterator[pd.DataFrame], seen: GroupState) -> Iterator[pd.DataFrame]:
    """The first landing of a file name that the stream has not met before."""
    first = None
    for rows in landings:
        rows = rows if first is None else pd.concat([first, rows])
        first = rows.nsmallest(1, "landed_at")
    if not seen.exists and first is not None:
        seen.update((True,))
        yield first


def ingest_archives_stream(landings: DataFrame, checkpoint: str, sink: str, raw_root: str,
                           available_now: bool = True) -> StreamingQuery:
    """Process each newly landed archive name once: land its member and record its status.

    ``landings`` is a streaming DataFrame of (file_name, feed, landed_at,
    content).  A name's first landing is processed; later landings of the
    same name are ignored.  The stream's own state remembers the names, so a
    batch costs what it brings, however many archives came before.  Its status
    rows go to the sink partition of the batch id, so a replayed batch rewrites
    its own rows only.
    """
    ship_package(landings.sparkSession)
    first = (landings.select("file_name", "feed", "landed_at", "content").groupBy("file_name")
             .applyInPandasWithState(_first_landing, "file_name string, feed string, landed_at timestamp, content binary",
                                     "seen boolean", "append", GroupStateTimeout.NoTimeout))

    def process(batch: DataFrame, batch_id: int) -> None:
        status = land_members(batch, raw_root).select("file_name", "feed", "landed_at", "member", "status", "lines")
        (status.withColumn("batch_id", F.lit(batch_id))
               .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("batch_id").parquet(sink))

    writer = first.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """The ingest sink as one row per archive name."""
    return spark.read.parquet(sink).select("file_name", "feed", "landed_at", "member", "status", "lines")


def incremental_silver_stream(events: DataFrame, allowed: DataFrame, checkpoint: str, silver: str,
                              staging_root: str, cutoff: str = E.EVENT_CUTOFF,
                              available_now: bool = True) -> StreamingQuery:
    """Maintain the silver event table from a stream of event lines.

    Each batch's rows pass the silver filter and are merged into the event-day
    partitions they touch (late rows land in their own earlier day).  Rows
    carry the id of the batch that wrote them, so a replayed batch replaces
    its own rows instead of adding them twice.
    """
    silver_rows = E.events_silver(events, allowed, cutoff)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        merge_into_partitions(rows, silver, "event_date", f"{staging_root}/batch-{batch_id}",
                              lambda cur, b: cur.where(F.col("batch_id") != F.lit(batch_id)))

    writer = silver_rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def daily_index_stream(events: DataFrame, allowed: DataFrame, checkpoint: str, sink: str, staging_root: str,
                       cutoff: str = E.EVENT_CUTOFF, available_now: bool = True,
                       late_days: int | None = None) -> StreamingQuery:
    """Keep the daily stability index current as event lines arrive.

    The streaming aggregation keeps running sums per (day, country) in its
    state store (one small row per key), emits the keys a batch changed
    (update mode), and the sink replaces those keys' rows inside their day
    partitions.  A late line revises its own day.

    ``late_days`` is off by default, so no line is ever dropped for being
    late.  Setting it adds a watermark on the event day: state of days older
    than that is evicted (bounded state for a stream that runs for years),
    and lines arriving later than that no longer revise their day.
    """
    clean = E.clean_events(E.events_silver(events, allowed, cutoff))
    keys = [F.col("event_date"), F.col("country")]
    if late_days is not None:
        clean = (clean.withColumn("__day_ts", F.col("event_date").cast("timestamp"))
                      .withWatermark("__day_ts", f"{int(late_days)} days"))
        keys.append(F.col("__day_ts"))
    sums = clean.groupBy(*keys).agg(
        F.sum(F.col("GoldsteinScale") * F.col("NumMentions")).alias("gm"),
        F.sum(F.col("AvgTone") * F.col("NumMentions")).alias("tm"),
        F.sum("NumMentions").alias("m"))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("event_date", "country", "gm", "tm", "m")
        merge_into_partitions(rows, sink, "event_date", f"{staging_root}/batch-{batch_id}",
                              lambda cur, b: cur.join(b.select("event_date", "country"),
                                                      ["event_date", "country"], "left_anti"))

    writer = sums.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_daily_index(spark: SparkSession, sink: str) -> DataFrame:
    """The streamed index in the batch index's shape."""
    t = spark.read.parquet(sink)
    return t.select(F.col("event_date").cast("date"), "country",
                    F.try_divide(F.col("gm"), F.col("m")).alias("goldstein_wa"),
                    F.try_divide(F.col("tm"), F.col("m")).alias("tone_wa")).select(*INDEX_SCHEMA.fieldNames())
