"""Document (knowledge graph) operators: parsing, filtering, theme counts and labelling."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions import parse as P
from geopulse.operators.aggregate import top_k
from geopulse.operators.joins import bounded_broadcast
from geopulse.operators.select import as_date, compact_date_floor

# Document filter defaults: publication day strictly after the cutoff, polarity below the limit.
DOCUMENT_CUTOFF = "2023-08-01"
POLARITY_LIMIT = 50.0
TOP_COUNTRIES = 50
VOCABULARY_SIZE = 1000

# Category names a theme label can take.
LABELS = ["SOCIAL", "POLITICAL", "ECONOMIC"]


def parse_documents(docs: DataFrame) -> DataFrame:
    """Typed view of every raw document row; nothing is filtered."""
    return docs.select(
        P.parse_date("DATE").alias("doc_date"),
        P.split_list("THEMES", ";").alias("themes"),
        P.primary_country("LOCATIONS").alias("country"),
        P.tone_average("TONE").alias("tone_avg"),
        P.tone_positive("TONE").alias("tone_pos"),
        P.tone_negative("TONE").alias("tone_neg"),
        P.tone_polarity("TONE").alias("polarity"),
        P.event_ids("CAMEOEVENTIDS").alias("event_ids"),
    )


def filter_documents(docs: DataFrame, cutoff: str | _dt.date = DOCUMENT_CUTOFF,
                     polarity_limit: float = POLARITY_LIMIT) -> DataFrame:
    """Documents dated strictly after ``cutoff`` whose polarity is below the limit.

    Adds ``doc_date``, ``country`` (first location's country) and ``tone_avg``.
    Malformed dates and NULL or unparsable polarity drop the row.
    """
    return (docs.where(compact_date_floor("DATE", cutoff))
                .select("*",
                        P.parse_date("DATE").alias("doc_date"),
                        P.primary_country("LOCATIONS").alias("country"),
                        P.tone_average("TONE").alias("tone_avg"),
                        P.tone_polarity("TONE").alias("polarity"))
                .where((F.col("doc_date") > as_date(cutoff))
                       & (F.col("polarity") < F.lit(float(polarity_limit)))))


def top_countries(filtered: DataFrame, k: int = TOP_COUNTRIES, ascending: bool = False) -> DataFrame:
    """The ``k`` countries with the most (or fewest) filtered documents: ``country``, ``doc_count``."""
    return top_k(filtered, "country", k, ascending=ascending, count_name="doc_count")


def theme_documents(docs: DataFrame, cutoff: str | _dt.date = DOCUMENT_CUTOFF) -> DataFrame:
    """Documents that feed theme statistics: dated after ``cutoff`` with THEMES and TONE present."""
    return (docs.where(compact_date_floor("DATE", cutoff))
                .select("*", P.parse_date("DATE").alias("doc_date"))
                .where((F.col("doc_date") > as_date(cutoff))
                       & F.col("THEMES").isNotNull() & F.col("TONE").isNotNull()))


def theme_counts(theme_docs: DataFrame) -> DataFrame:
    """Occurrences of each theme (repeats within a document and document copies all count)."""
    pieces = theme_docs.select(F.explode(P.split_list("THEMES", ";")).alias("theme"))
    return pieces.groupBy("theme").agg(F.count(F.lit(1)).alias("occurrences"))


def vocabulary(counts: DataFrame, size: int = VOCABULARY_SIZE) -> list[str]:
    """The ``size`` most frequent themes, most frequent first, ties by theme ascending.

    The list is bounded by ``size``, so it is safe to bring to the driver.
    """
    rows = counts.orderBy(F.col("occurrences").desc(), F.col("theme").asc()).limit(size).collect()
    return [r["theme"] for r in rows]


def multi_hot(theme_docs: DataFrame, vocab: list[str]) -> DataFrame:
    """One 0/1 flag per vocabulary theme for each document (repeats still give 1).

    A binary ``CountVectorizerModel`` over the fixed vocabulary looks each
    piece up in a hash map on the executors; the sparse result is expanded to
    the dense flag array the feature table stores.
    """
    from pyspark.ml.feature import CountVectorizerModel
    from pyspark.ml.functions import vector_to_array

    pieces = theme_docs.select("doc_date", F.col("THEMES").alias("themes"), F.col("TONE").alias("tone"),
                               P.split_list("THEMES", ";").alias("__pieces"))
    if not vocab:
        return pieces.select("doc_date", "themes", "tone", F.array().cast("array<int>").alias("flags"))
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="__pieces", outputCol="__v", binary=True)
    return cv.transform(pieces).select("doc_date", "themes", "tone",
                                       vector_to_array("__v").cast("array<int>").alias("flags"))


def label_documents(docs: DataFrame, labels: DataFrame, id_col: str, keep: list[str],
                    themes_col: str = "THEMES", theme_key: str = "theme",
                    label_col: str = "label") -> DataFrame:
    """Attach a label to every mapped theme of each document.

    Explodes each document's theme pieces with their positions, joins the
    (broadcast) theme-to-label table and regroups per ``id_col``.  Unmapped
    themes vanish, repeats stay, and the order of the pieces is kept, so the
    output arrays ``themes`` and ``labels`` are aligned.  A document without a
    mapped theme gets two empty arrays.  The regrouping aggregates partially
    before its shuffle, and the ids are unique, so no group is hot.
    """
    lk = labels.select(F.col(theme_key).alias("__theme"), F.col(label_col).alias("__label"))
    exploded = docs.select(id_col, *keep, F.posexplode_outer(P.split_list(themes_col, ";")).alias("__pos", "__piece"))
    joined = exploded.join(bounded_broadcast(lk), F.col("__piece") == F.col("__theme"), "left")
    item = F.when(F.col("__label").isNotNull(),
                  F.struct(F.col("__pos").alias("pos"), F.col("__piece").alias("theme"),
                           F.col("__label").alias("label")))
    grouped = joined.groupBy(id_col, *keep).agg(F.array_sort(F.collect_list(item)).alias("__items"))
    return grouped.select(id_col, *keep,
                          F.transform("__items", lambda x: x["theme"]).alias("themes"),
                          F.transform("__items", lambda x: x["label"]).alias("labels"))


def label_shares(labelled: DataFrame, labels_col: str = "labels", tone_col: str = "tone_avg") -> DataFrame:
    """Percentage of a document's labels in each category and its economic tone.

    Shares are NULL (never an error) for a document without labels; economic
    tone = economic share * tone / 100.
    """
    n = F.size(labels_col)

    def share(name: str):
        hits = F.size(F.filter(labels_col, lambda x: x == F.lit(name)))
        return F.when(n > 0, F.try_divide(F.lit(100.0) * hits, n))

    return labelled.select("*", share("SOCIAL").alias("social_share"),
                           share("POLITICAL").alias("political_share"),
                           share("ECONOMIC").alias("economic_share")) \
                   .withColumn("economic_tone", F.col("economic_share") * F.col(tone_col) / F.lit(100.0))


def daily_mean(df: DataFrame, keys: list[str], value: str, out: str, count_name: str = "docs") -> DataFrame:
    """Unweighted mean of ``value`` per group (NULLs ignored) and the number of rows."""
    return df.groupBy(*keys).agg(F.avg(value).alias(out), F.count(F.lit(1)).alias(count_name))


# Reasons a raw document row leaves the labelled-documents job, in the order the rules apply.
DOCUMENT_DROP_REASONS = ["malformed_date", "before_cutoff", "polarity", "country_not_allowed",
                         "no_themes", "kept"]


def document_drop_reasons(docs: DataFrame, allowed: DataFrame, cutoff: str | _dt.date = DOCUMENT_CUTOFF,
                          polarity_limit: float = POLARITY_LIMIT) -> DataFrame:
    """Each raw document row with the first rule of the labelled-documents job that it fails."""
    ok = F.broadcast(allowed.select(F.col("country").alias("__c")).distinct()
                     .withColumn("__allowed", F.lit(True)))
    d = docs.select(P.parse_date("DATE").alias("doc_date"), P.tone_polarity("TONE").alias("polarity"),
                    P.primary_country("LOCATIONS").alias("country"), "THEMES")
    d = d.join(ok, d["country"] == F.col("__c"), "left")
    reason = (F.when(F.col("doc_date").isNull(), "malformed_date")
               .when(F.col("doc_date") <= as_date(cutoff), "before_cutoff")
               .when(F.col("polarity").isNull() | (F.col("polarity") >= F.lit(float(polarity_limit))), "polarity")
               .when(F.col("__allowed").isNull(), "country_not_allowed")
               .when(F.col("THEMES").isNull(), "no_themes")
               .otherwise("kept"))
    return d.select(reason.alias("reason"))


def stack_counts(counts: DataFrame, names: list[str], key: str, value_cols: list[str]) -> DataFrame:
    """Turn a one-row frame of per-name totals ``<name>__<value>`` into one row per name."""
    parts = ", ".join([f"'{n}', " + ", ".join(f"`{n}__{v}`" for v in value_cols) for n in names])
    cols = ", ".join([key] + value_cols)
    return counts.selectExpr(f"stack({len(names)}, {parts}) as ({cols})")
