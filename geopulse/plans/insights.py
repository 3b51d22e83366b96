"""What lies behind the stability index: alert briefings, hotspots, leading themes and stories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.functions import parse as P
from geopulse.operators import documents as D
from geopulse.operators import events as E
from geopulse.operators.graph import connected_components
from geopulse.operators.joins import bounded_broadcast
from geopulse.operators.records import with_record_id
from geopulse.operators.select import as_date, compact_date_floor
from geopulse.plans.common import silver_events, stability_index
from geopulse.plans.documents import kept_rows
from geopulse.session import run_dir
from geopulse.sources.tables import read_documents, read_events, read_table, write_table

BRIEFING_THEMES = 5
# Days by which a theme may run ahead, and days on which it must occur to count.
LEAD_DAYS = (1, 7, 30)
LEAD_LEAST_DAYS = 30
LEAD_THEMES = 10
# Two-sided 5 % point of the normal distribution.
SIGNIFICANT = 1.96


def alert_briefing(alerts: DataFrame, labelled: DataFrame, k: int = BRIEFING_THEMES) -> DataFrame:
    """The themes that set an alert day's news about the country apart.

    ``alerts`` holds ``country, event_date``, ``labelled`` the labelled
    documents.  A theme's excess is its share of the day's documents beyond its
    share of all the country's documents.  The ``k`` themes with the highest
    positive excess are ranked from 1, ties by theme, with the number of the
    day's documents that carry them and their mean tone.
    """
    docs = labelled.select("country", F.col("doc_date").alias("event_date"), "tone_avg", F.array_distinct("themes").alias("themes"))
    per_day = docs.groupBy("country", "event_date").agg(F.count("*").alias("day_docs"))
    per_country = per_day.groupBy("country").agg(F.sum("day_docs").alias("all_docs"))
    day_themes = (docs.select("country", "event_date", "tone_avg", F.explode("themes").alias("theme"))
                  .groupBy("country", "event_date", "theme").agg(F.count("*").alias("docs"), F.avg("tone_avg").alias("tone_avg")))
    usual = day_themes.groupBy("country", "theme").agg(F.sum("docs").alias("theme_docs"))
    found = (day_themes.join(alerts.select("country", "event_date").distinct(), ["country", "event_date"], "left_semi")
             .join(per_day, ["country", "event_date"]).join(per_country, "country").join(usual, ["country", "theme"]))
    excess = F.round(F.col("docs") / F.col("day_docs") - F.col("theme_docs") / F.col("all_docs"), 6)
    rank = F.row_number().over(Window.partitionBy("country", "event_date").orderBy(F.desc("excess"), "theme"))
    return (found.withColumn("excess", excess).where("excess > 0").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("country", "event_date", "rank", "theme", "excess", "docs", "tone_avg"))


def stability_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """One-degree cells of the map whose events, with those of their neighbours, are unusually unstable in a month.

    ``goldstein`` is the mention-weighted mean of a cell's events.  ``z`` tells
    how far the cell and its neighbours lie from the month's mean (the local
    statistic of Getis and Ord); below -1.96 the cell is a hotspot.  Events of
    which only the country is known don't count.
    """
    rows = (E.clean_events(silver_events(spark, root), ["ActionGeo_Type", "ActionGeo_Lat", "ActionGeo_Long"])
            .where("ActionGeo_Type <> 1 and ActionGeo_Lat between -90 and 90 and ActionGeo_Long is not null"))
    cells = (rows.groupBy(F.trunc("event_date", "month").alias("month"), F.floor("ActionGeo_Lat").cast("int").alias("cell_lat"),
                          F.expr("cast(pmod(floor(ActionGeo_Long) + 180, 360) - 180 as int)").alias("cell_lon"))
             .agg(F.count("*").alias("events"), F.sum("NumMentions").alias("mentions"),
                  F.sum(F.col("GoldsteinScale") * F.col("NumMentions")).alias("weighted"))
             .where("mentions > 0").select("month", "cell_lat", "cell_lon", "events", (F.col("weighted") / F.col("mentions")).alias("x")))
    path = f"{run_dir(spark, 'stability_hotspots')}/cells"
    write_table(cells, path)
    cells = spark.read.parquet(path)
    month = cells.groupBy("month").agg(F.count("*").alias("n"), F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"))
    # Every cell adds its value to the nine cells around it.
    steps = F.explode(F.array(*[F.struct(F.lit(a).alias("lat"), F.lit(b).alias("lon")) for a in (-1, 0, 1) for b in (-1, 0, 1)]))
    around = (cells.select("month", "cell_lat", "cell_lon", "x", steps.alias("step"))
              .groupBy("month", (F.col("cell_lat") + F.col("step.lat")).alias("cell_lat"),
                       F.expr("cast(pmod(cell_lon + step.lon + 180, 360) - 180 as int)").alias("cell_lon"))
              .agg(F.count("*").alias("k"), F.sum("x").alias("t")))
    z = F.when((F.col("n") > F.col("k")) & (F.col("sd") >= 0.000001),
               F.expr("(t - k * mean) / (sd * sqrt((n * k - k * k) / (n - 1)))"))
    return (cells.join(around, ["month", "cell_lat", "cell_lon"]).join(F.broadcast(month), "month").withColumn("z", z)
            .select("month", "cell_lat", "cell_lon", "events", F.round("x", 6).alias("goldstein"), F.round("z", 6).alias("z"),
                    (F.col("z") < -SIGNIFICANT).alias("hotspot")))


def stability_leading_themes(spark: SparkSession, root: str, leads: tuple[int, ...] = LEAD_DAYS, k: int = LEAD_THEMES,
                             least_days: int = LEAD_LEAST_DAYS) -> DataFrame:
    """Themes whose share of a country's news runs ahead of falling stability.

    For each lead, a theme's daily share is correlated with the stability index
    that many days later, over all days with documents and an index value.
    The ``k`` themes with the lowest significant correlation are ranked.
    Days without the theme add to the counts alone, so the work follows the
    themes that occur.
    """
    out = run_dir(spark, "stability_leading_themes")
    docs = kept_rows(spark, root, read_documents(spark, root)).select(
        "country", "doc_date", F.array_distinct(P.split_list("THEMES", ";")).alias("themes"))
    write_table(docs.groupBy("country", "doc_date").agg(F.count("*").alias("docs")), f"{out}/days")
    write_table(docs.select("country", "doc_date", F.explode("themes").alias("theme"))
                .groupBy("country", "doc_date", "theme").agg(F.count("*").alias("carried")), f"{out}/themes")
    write_table(stability_index(spark, root).where("goldstein_wa is not null").select("country", "event_date", "goldstein_wa"), f"{out}/index")
    days, themes, index = (spark.read.parquet(f"{out}/{name}") for name in ("days", "themes", "index"))

    later = index.select("country", F.explode(F.array(*map(F.lit, leads))).alias("lag"), "event_date", F.col("goldstein_wa").alias("g"))
    pairs = days.join(later.select("country", "lag", F.expr("date_sub(event_date, lag)").alias("doc_date"), "g"), ["country", "doc_date"])
    whole = pairs.groupBy("country", "lag").agg(F.count("*").alias("days"), F.avg("g").alias("mean"), F.var_pop("g").alias("variance"))
    whole = bounded_broadcast(whole)
    share = F.col("carried") / F.col("docs")
    sums = (themes.join(pairs, ["country", "doc_date"]).join(whole, ["country", "lag"])
            .groupBy("country", "lag", "theme", "days", "variance")
            .agg(F.count("*").alias("present"), F.sum(share).alias("s"), F.sum(share * share).alias("ss"),
                 F.sum(share * (F.col("g") - F.col("mean"))).alias("sg")).where(F.col("present") >= least_days))
    spread = F.expr("(ss - s * s / days) * variance * days")
    r = F.round(F.when(spread > 1e-18, F.col("sg") / F.sqrt(spread)), 6)
    rank = F.row_number().over(Window.partitionBy("country", "lag").orderBy("r", "theme"))
    return (sums.withColumn("r", r).where(F.col("r") < -SIGNIFICANT / F.sqrt("days")).withColumn("rank", rank)
            .where(F.col("rank") <= k).select("country", "lag", "rank", "theme", "days", "r"))


def _commonest(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key, value``: the most frequent value of each key, the smallest among equals."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("n"))
    return counts.groupBy(key).agg(F.min_by(value, F.struct(-F.col("n"), value)).alias(value))


def stories(docs: DataFrame, events: DataFrame, out: str) -> DataFrame:
    """Group documents that cite a common event, directly or through others, and summarise each group.

    ``docs`` holds ``record_id, doc_date, country, tone_avg, themes, event_ids``,
    ``events`` the known ``event_id``.  The story of every cited event is
    written to ``out``/events.  A story is named by its smallest event.
    """
    spark = docs.sparkSession
    write_table(docs, f"{out}/documents")
    docs = spark.read.parquet(f"{out}/documents")
    cited = docs.select("record_id", F.explode(F.array_distinct("event_ids")).alias("event_id"))
    write_table(cited.join(events.select("event_id").distinct(), "event_id"), f"{out}/links")
    links = spark.read.parquet(f"{out}/links")
    # A document ties all its events to the smallest of them, so documents need no nodes of their own.
    first = links.groupBy("record_id").agg(F.min("event_id").alias("a"))
    edges = links.join(first, "record_id").where("a <> event_id").select("a", F.col("event_id").alias("b")).distinct()
    joined = connected_components(edges).withColumnRenamed("node", "event_id")
    write_table(links.select("event_id").distinct().join(joined, "event_id", "left")
                .select("event_id", F.coalesce("component", "event_id").alias("story_id")), f"{out}/events")
    story_of = spark.read.parquet(f"{out}/events")
    told = (first.join(story_of, F.col("a") == F.col("event_id")).select("record_id", "story_id").join(docs, "record_id"))
    summary = told.groupBy("story_id").agg(F.count("*").alias("docs"), F.min("doc_date").alias("first_date"),
                                           F.max("doc_date").alias("last_date"), F.round(F.avg("tone_avg"), 6).alias("tone_avg"))
    themes = told.select("story_id", F.explode(F.array_distinct("themes")).alias("top_theme"))
    return (summary.join(story_of.groupBy("story_id").agg(F.count("*").alias("events")), "story_id")
            .join(_commonest(told, "story_id", "country"), "story_id", "left")
            .join(_commonest(themes, "story_id", "top_theme"), "story_id", "left")
            .select("story_id", "events", "docs", "first_date", "last_date", "country", "top_theme", "tone_avg"))


def news_stories(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stories told by the documents after the cutoff that cite known events."""
    docs = with_record_id(read_table(spark, root, "news_docs")).where(compact_date_floor("DATE", D.DOCUMENT_CUTOFF))
    parsed = docs.select("record_id", P.parse_date("DATE").alias("doc_date"), P.primary_country("LOCATIONS").alias("country"),
                         P.tone_average("TONE").alias("tone_avg"), P.split_list("THEMES", ";").alias("themes"),
                         P.event_ids("CAMEOEVENTIDS").alias("event_ids")).where(F.col("doc_date") > as_date(D.DOCUMENT_CUTOFF))
    events = read_events(spark, root).select(F.col("GLOBALEVENTID").alias("event_id"))
    return stories(parsed, events, out or run_dir(spark, "news_stories"))
