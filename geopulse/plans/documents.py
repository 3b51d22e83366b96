"""Document jobs: country ranking, theme statistics, labelling and tone shares."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions import parse as P
from geopulse.operators import documents as D
from geopulse.operators import profile as PR
from geopulse.operators.joins import keep_keys
from geopulse.operators.records import with_record_id
from geopulse.operators.select import as_date, compact_date_floor
from geopulse.plans.common import document_countries
from geopulse.schemas import DOCUMENT_COLUMNS
from geopulse.session import run_dir
from geopulse.sources.tables import read_documents, read_events, read_table, write_table

log = logging.getLogger("geopulse")


def top_document_countries(spark: SparkSession, root: str, k: int = D.TOP_COUNTRIES,
                           out: str | None = None) -> DataFrame:
    """The ``k`` countries with the most filtered documents, written as the country table.

    The events job restricts events to these countries.
    """
    out = out or f"{run_dir(spark, 'top_document_countries')}/countries"
    write_table(document_countries(spark, root, k).coalesce(1), out)
    return spark.read.parquet(out)


def rarest_countries(spark: SparkSession, root: str, k: int = D.TOP_COUNTRIES) -> DataFrame:
    """The ``k`` countries with the fewest filtered documents."""
    return document_countries(spark, root, k, ascending=True)


def parse_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every raw document row as typed fields: date, themes, country, tone components, event ids."""
    return D.parse_documents(read_documents(spark, root))


def document_record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every raw document row with a stable ``record_id``."""
    docs = read_table(spark, root, "news_docs")
    return with_record_id(docs).select(*DOCUMENT_COLUMNS, "record_id")


def document_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count and percentage of every raw document column."""
    return PR.null_profile(read_documents(spark, root), DOCUMENT_COLUMNS)


def theme_counts(spark: SparkSession, root: str,
                 jdbc_url: str | None = None, jdbc_table: str = "theme_counts",
                 jdbc_properties: dict | None = None) -> DataFrame:
    """Occurrences of every theme in documents after the cutoff, published most frequent first.

    The counts are published to the serving database table ``jdbc_table``
    (``jdbc_url``; a local session without one uses an in-process database)
    and read back from it.  A cluster needs a database url.
    """
    from geopulse.sources.jdbc import read_jdbc, serving_url, write_jdbc
    counts = D.theme_counts(D.theme_documents(read_documents(spark, root)))
    ordered = counts.orderBy(F.col("occurrences").desc(), F.col("theme").asc())
    url = serving_url(spark, jdbc_url)
    if not url:
        raise ValueError("theme_counts needs a database url on a cluster")
    props = jdbc_properties or {}
    write_jdbc(ordered, url, jdbc_table, "overwrite", props)
    return read_jdbc(spark, url, jdbc_table, props).select("theme", F.col("occurrences").cast("bigint"))


def theme_multi_hot(spark: SparkSession, root: str, size: int = D.VOCABULARY_SIZE,
                    out: str | None = None) -> DataFrame:
    """The multi-hot theme feature table: one 0/1 flag per top theme for each document."""
    docs = D.theme_documents(read_documents(spark, root))
    vocab = D.vocabulary(D.theme_counts(docs), size)
    out = out or f"{run_dir(spark, 'theme_multi_hot')}/multi_hot"
    write_table(D.multi_hot(docs, vocab), out)
    return spark.read.parquet(out)


def approx_distinct_themes(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct themes per month (HyperLogLog) and the exact number of theme pieces."""
    docs = read_documents(spark, root).select(P.parse_date("DATE").alias("d"), "THEMES").where(F.col("d").isNotNull())
    pieces = docs.select(F.trunc("d", "month").alias("month"), F.explode(P.split_list("THEMES", ";")).alias("theme"))
    return pieces.groupBy("month").agg(F.approx_count_distinct("theme", rsd).alias("estimate"),
                                       F.count(F.lit(1)).alias("themes_total"))


def documents_drop_report(spark: SparkSession, root: str) -> DataFrame:
    """How many raw document rows each rule of the labelled-documents job removes."""
    reasons = D.document_drop_reasons(read_documents(spark, root), document_countries(spark, root))
    aggs = [F.count_if(F.col("reason") == F.lit(r)).alias(f"{r}__rows") for r in D.DOCUMENT_DROP_REASONS]
    return D.stack_counts(reasons.agg(*aggs), D.DOCUMENT_DROP_REASONS, "reason", ["rows"])


def kept_documents(spark: SparkSession, root: str) -> DataFrame:
    """Filtered documents of the top countries with themes, each with a stable record id."""
    return kept_rows(spark, root, with_record_id(read_table(spark, root, "news_docs")))


def kept_rows(spark: SparkSession, root: str, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that get labelled: filtered, with themes, about a top country."""
    filtered = D.filter_documents(docs).where(F.col("THEMES").isNotNull())
    return keep_keys(filtered, document_countries(spark, root), "country", bounded=True)


def labelled_documents(spark: SparkSession, root: str, labels: DataFrame | None = None,
                       out: str | None = None) -> DataFrame:
    """Silver to gold for documents: every kept document with its mapped themes and their labels.

    ``labels`` maps ``theme`` to ``label``; by default it is the clustering
    result of ``geopulse.plans.themes.theme_labels``.  The labelled table is
    written (overwriting) and returned.
    """
    if labels is None:
        from geopulse.plans.themes import theme_labels
        labels = theme_labels(spark, root).select("theme", F.col("cluster_name").alias("label"))
    labels = labels.select("theme", "label").persist()
    kept = kept_documents(spark, root)
    lab = D.label_documents(kept, labels, "record_id", ["doc_date", "country", "tone_avg"])
    out = out or f"{run_dir(spark, 'labelled_documents')}/labelled"
    write_table(lab.select("doc_date", "country", "tone_avg", "themes", "labels"), out)
    labels.unpersist()
    return spark.read.parquet(out)


def label_share_frame(labelled: DataFrame) -> DataFrame:
    return D.label_shares(labelled).select("doc_date", "country", "tone_avg", "social_share",
                                            "political_share", "economic_share", "economic_tone")


def document_label_shares(spark: SparkSession, root: str, labels: DataFrame | None = None) -> DataFrame:
    """Per labelled document, the share of each label category and the economic tone."""
    return label_share_frame(labelled_documents(spark, root, labels))


def daily_economic_tone(spark: SparkSession, root: str, labels: DataFrame | None = None) -> DataFrame:
    """Per country and day, the mean economic tone of labelled documents."""
    shares = document_label_shares(spark, root, labels)
    return D.daily_mean(shares, ["country", "doc_date"], "economic_tone", "economic_tone")


def country_tone_index(spark: SparkSession, root: str) -> DataFrame:
    """Per country and day, the article-weighted mean tone of all documents that get labelled.

    A second indicator beside the stability index.  Documents without a tone
    count in ``docs`` but not in the mean, which is NULL when no articles stand behind it.
    """
    kept = kept_rows(spark, root, read_documents(spark, root))
    articles = F.when(F.col("tone_avg").isNotNull(), F.col("NUMARTS"))
    return kept.groupBy("country", "doc_date").agg(
        F.try_divide(F.sum(F.col("tone_avg") * articles), F.sum(articles)).alias("tone_index"),
        F.count(F.lit(1)).alias("docs"))


def event_document_links(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Events that documents cite, each with its number of documents and their mean tone.

    The links, one row per document and cited event, are written to ``out``.
    Re-sent copies of an event are one event; an id that a document repeats is
    one citation.  Ids of unknown events give nothing.
    """
    docs = with_record_id(read_table(spark, root, "news_docs")).where(compact_date_floor("DATE", D.DOCUMENT_CUTOFF))
    cited = (docs.select("record_id", P.parse_date("DATE").alias("doc_date"), P.tone_average("TONE").alias("doc_tone"),
                         F.explode(F.array_distinct(P.event_ids("CAMEOEVENTIDS"))).alias("event_id"))
             .where(F.col("doc_date") > as_date(D.DOCUMENT_CUTOFF)))
    events = (read_events(spark, root)
              .select(F.col("GLOBALEVENTID").alias("event_id"), P.parse_date("SQLDATE").alias("event_date"),
                      F.col("ActionGeo_CountryCode").alias("country"), F.col("GoldsteinScale").alias("goldstein"))
              .dropDuplicates(["event_id"]))
    out = out or f"{run_dir(spark, 'event_document_links')}/links"
    write_table(cited.join(events, "event_id"), out)
    return spark.read.parquet(out).groupBy("event_id", "event_date", "country", "goldstein").agg(
        F.count(F.lit(1)).alias("docs"), F.avg("doc_tone").alias("tone_avg"))
