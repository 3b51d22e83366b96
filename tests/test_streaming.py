"""Streams fed in rounds, restarting from the checkpoint each round, equal the batch jobs."""

import os

from pyspark.sql import functions as F

from geopulse.operators import events as E
from geopulse.plans.common import document_countries, stability_index
from geopulse.schemas import EVENT_SCHEMA
from geopulse.sources.tables import read_events, read_table
from geopulse.streaming import jobs as SJ
from geopulse.streaming.sinks import merge_into_partitions


def _rounds(values, k):
    values = sorted(values)
    n = -(-len(values) // k)
    return [values[i:i + n] for i in range(0, len(values), n)]


def _feed_events(spark, root, base, run):
    events = read_events(spark, root)
    days = [r[0] for r in events.select("DATEADDED").distinct().collect()]
    landing = os.path.join(base, "landing")
    for chunk in _rounds(days, 3):
        events.where(F.col("DATEADDED").isin(chunk)).coalesce(1).write.mode("append").parquet(landing)
        run(spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing))


def test_stream_index_equals_batch(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    allowed_path = os.path.join(scratch, "allowed")
    document_countries(spark, root).write.parquet(allowed_path)
    allowed = spark.read.parquet(allowed_path)
    _feed_events(spark, root, scratch, lambda s: SJ.daily_index_stream(
        s, allowed, os.path.join(scratch, "ck"), os.path.join(scratch, "index"), os.path.join(scratch, "stage")))
    streamed = SJ.read_daily_index(spark, os.path.join(scratch, "index"))
    batch = stability_index(spark, root)
    r = lambda df: df.select("event_date", "country", F.round("goldstein_wa", 9).alias("g"), F.round("tone_wa", 9).alias("t"))
    assert r(streamed).exceptAll(r(batch)).count() == 0 and r(batch).exceptAll(r(streamed)).count() == 0


def test_incremental_silver_equals_batch(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    allowed_path = os.path.join(scratch, "allowed")
    document_countries(spark, root).write.parquet(allowed_path)
    allowed = spark.read.parquet(allowed_path)
    silver = os.path.join(scratch, "silver")
    _feed_events(spark, root, scratch, lambda s: SJ.incremental_silver_stream(
        s, allowed, os.path.join(scratch, "ck"), silver, os.path.join(scratch, "stage")))
    cols = ["GLOBALEVENTID", "event_date", "ActionGeo_CountryCode", "GoldsteinScale", "NumMentions", "AvgTone"]
    got = spark.read.parquet(silver).select(*cols).withColumn("event_date", F.col("event_date").cast("date"))
    want = E.events_silver(read_events(spark, root), allowed).select(*cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_archive_stream_processes_each_name_once(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    arch = read_table(spark, root, "feed_archives").select("file_name", "feed", "landed_at", "content")
    times = [r[0] for r in arch.select("landed_at").distinct().collect()]
    landing = os.path.join(scratch, "landing")
    for chunk in _rounds(times, 3):
        arch.where(F.col("landed_at").isin(chunk)).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(arch.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        SJ.ingest_archives_stream(stream, os.path.join(scratch, "ck"), os.path.join(scratch, "sink"),
                                  os.path.join(scratch, "raw"))
    got = SJ.read_ingested(spark, os.path.join(scratch, "sink"))
    first = arch.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    assert got.count() == first.count() == got.select("file_name").distinct().count()
    assert got.join(first, ["file_name", "landed_at"]).count() == first.count()
    assert got.where("status = 'corrupt'").count() == 1


def test_stream_index_with_watermark_keeps_recent_days(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    allowed_path = os.path.join(scratch, "allowed")
    document_countries(spark, root).write.parquet(allowed_path)
    allowed = spark.read.parquet(allowed_path)
    _feed_events(spark, root, scratch, lambda s: SJ.daily_index_stream(
        s, allowed, os.path.join(scratch, "ck"), os.path.join(scratch, "index"), os.path.join(scratch, "stage"),
        late_days=100000))
    streamed = SJ.read_daily_index(spark, os.path.join(scratch, "index"))
    batch = stability_index(spark, root)
    assert streamed.count() == batch.count()


def test_a_merge_computes_its_batch_once_and_keeps_other_days(spark, scratch):
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            made.add(len(b))
            yield b

    target, staging = os.path.join(scratch, "days"), os.path.join(scratch, "stage")
    for rows in ([(1, "a"), (2, "a"), (3, "b")], [(4, "a"), (5, "c")], []):
        batch = spark.createDataFrame(rows, "id long, day string").mapInPandas(counted, "id long, day string")
        merge_into_partitions(batch, target, "day", staging, lambda current, b: current.where("id <> 1"))
    assert made.value == 5
    assert sorted(map(tuple, spark.read.parquet(target).select("id", "day").collect())) == [(2, "a"), (3, "b"), (4, "a"), (5, "c")]
