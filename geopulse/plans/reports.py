"""Cross-job reports: world averages, model coverage per country and cluster vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions.text import theme_tokens
from geopulse.operators.aggregate import top_per_group

MIN_FEATURE_ROWS = 31
MIN_TONE_DAYS = 101


def world_averages(index: DataFrame, shares: DataFrame) -> DataFrame:
    """One row: mean index values over all (day, country) rows and mean label shares over all documents.

    Both inputs are stacked into one frame (each side's absent columns NULL)
    and averaged in a single aggregation; ``avg`` skips the NULLs.
    """
    none = F.lit(None).cast("double")
    a = index.select(F.col("goldstein_wa").alias("g"), F.col("tone_wa").alias("t"),
                     none.alias("s"), none.alias("p"), none.alias("e"))
    b = shares.select(none.alias("g"), none.alias("t"), F.col("social_share").alias("s"),
                      F.col("political_share").alias("p"), F.col("economic_share").alias("e"))
    return a.unionByName(b).agg(F.avg("g").alias("avg_goldstein"), F.avg("t").alias("avg_tone"),
                                F.avg("s").alias("avg_social_share"), F.avg("p").alias("avg_political_share"),
                                F.avg("e").alias("avg_economic_share"))


def supported_countries(features: DataFrame, daily_tone: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per country: stability feature rows, tone days, labelled documents, and whether each model can fit."""
    f = features.groupBy("country").agg(F.count(F.lit(1)).alias("feature_rows"))
    t = daily_tone.groupBy("country").agg(F.count(F.lit(1)).alias("tone_days"))
    lab = labelled.groupBy("country").agg(F.count(F.lit(1)).alias("labelled_docs"))
    out = f.join(t, "country", "full").join(lab, "country", "full")
    out = out.select("country", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in ("feature_rows", "tone_days", "labelled_docs")])
    return out.select("*", (F.col("feature_rows") >= MIN_FEATURE_ROWS).alias("stability_ok"),
                      (F.col("tone_days") >= MIN_TONE_DAYS).alias("tone_ok"))


def cluster_top_tokens(labelled_themes: DataFrame, k: int = 10, theme_col: str = "theme",
                       cluster_col: str = "cluster") -> DataFrame:
    """The ``k`` most frequent tokens of each cluster's themes (each theme once, repeats within it counted)."""
    themes = labelled_themes.select(F.col(cluster_col).alias("cluster"), theme_col).distinct()
    tokens = themes.select("cluster", F.explode(theme_tokens(F.col(theme_col))).alias("token"))
    top = top_per_group(tokens, "cluster", "token", "occurrences", k)
    return top.select("cluster", F.col("rank").cast("int"), "token", "occurrences")
