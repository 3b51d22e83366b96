"""Theme jobs: tokens, TF-IDF, word vectors, clustering into labels, and projections."""

from __future__ import annotations

from itertools import permutations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.text import theme_tokens as tokens_of
from geopulse.operators import documents as D
from geopulse.operators import text as TX
from geopulse.operators.joins import bounded_broadcast
from geopulse.operators.records import with_record_id
from geopulse.session import run_dir
from geopulse.sources.tables import read_documents, read_table, write_table

# Tokens that speak for each name of a theme cluster.
NAME_TOKENS = {
    "ECONOMIC": ["econ", "economic", "economy", "trade", "market", "markets", "finance", "financial", "bank", "banking", "price",
                 "prices", "debt", "tax", "fiscal", "currency", "investment", "business", "industry", "employment", "income"],
    "SOCIAL": ["soc", "social", "health", "medical", "disease", "education", "school", "family", "children", "culture", "religion",
               "language", "ethnicity", "community", "crime", "migration", "refugees", "housing", "poverty", "women", "youth"],
    "POLITICAL": ["pol", "political", "politics", "policy", "government", "governance", "election", "elections", "legislation",
                  "democracy", "parliament", "party", "leader", "military", "security", "conflict", "war", "protest", "treaty",
                  "diplomacy", "sovereignty"],
}
VECTOR_SIZE = 100
TFIDF_TERMS = 5000


def _theme_counts(spark: SparkSession, root: str) -> DataFrame:
    return D.theme_counts(D.theme_documents(read_documents(spark, root)))


def theme_counts_table(spark: SparkSession, root: str) -> DataFrame:
    """The theme counts, written once.

    Fitting a model reads its input many times; without the table, each time
    would count the themes of all documents again.
    """
    path = f"{run_dir(spark, 'theme_counts')}/counts"
    write_table(_theme_counts(spark, root), path)
    return spark.read.parquet(path)


def theme_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each theme of the theme counts split into word tokens, noise words removed."""
    return _with_tokens(_theme_counts(spark, root))


def _with_tokens(counts: DataFrame) -> DataFrame:
    return counts.select("theme", tokens_of(F.col("theme")).alias("tokens"))


def theme_tfidf(spark: SparkSession, root: str, max_terms: int = TFIDF_TERMS) -> DataFrame:
    """TF-IDF of the terms of each filtered document's THEMES (a whole theme is one term)."""
    docs = D.theme_documents(with_record_id(read_table(spark, root, "news_docs")))
    terms = docs.select("record_id", "THEMES",
                        F.transform(F.regexp_extract_all("THEMES", F.lit(r"\w{2,}"), 0), F.lower).alias("terms"))
    weights = TX.tfidf(terms, "record_id", "terms", max_terms, ids_unique=True)
    return weights.join(terms.select("record_id", "THEMES"), "record_id") \
                  .select(F.col("THEMES").alias("themes"), "term", "weight")


def theme_word_vectors(spark: SparkSession, root: str, size: int = VECTOR_SIZE, seed: int = 42) -> DataFrame:
    """A ``size``-dimensional vector per theme token, learnt from the token sequences of all themes."""
    model = TX.train_word_vectors(_with_tokens(theme_counts_table(spark, root)), "tokens", "theme", size, 5, 1, seed)
    return TX.word_vectors(model)


def name_clusters(tokens: DataFrame, names: dict[str, list[str]]) -> dict[int, str]:
    """Name each cluster from its tokens ``(cluster, token, n)``.

    A name's evidence in a cluster is the share of the cluster's tokens that
    speak for it.  Each name is given once, so that the evidence is largest
    over all clusters together; how the clusters are numbered plays no part,
    except that it settles ties.  There must be a name for every cluster.
    """
    rows = tokens.groupBy("cluster").agg(F.sum("n").alias("all"), *[
        F.sum(F.when(F.lower("token").isin(words), F.col("n")).otherwise(0)).alias(name) for name, words in names.items()]).collect()
    share = {r["cluster"]: {name: r[name] / r["all"] for name in names} for r in rows}
    clusters = sorted(share)
    best = max(permutations(names, len(clusters)), key=lambda order: sum(share[c][name] for c, name in zip(clusters, order)))
    return dict(zip(clusters, best))


def theme_labels(spark: SparkSession, root: str, names: dict[str, list[str]] | None = None, k: int = 3, seed: int = 42,
                 out: str | None = None) -> DataFrame:
    """Label every theme by clustering the mean word vector of its tokens into ``k`` groups.

    Clusters are named by their own tokens, see :func:`name_clusters`;
    ``names`` lists the tokens that speak for each name.
    The theme-to-label table is written, overwriting, and returned.
    """
    names = names or NAME_TOKENS
    counts = theme_counts_table(spark, root)
    sentences = _with_tokens(counts)
    model = TX.train_word_vectors(sentences, "tokens", "theme", VECTOR_SIZE, 5, 1, seed)
    pooled = TX.mean_pool(sentences, "theme", "tokens", TX.word_vectors(model), VECTOR_SIZE)
    feats = pooled.select("theme", array_to_vector("vector").alias("features"))
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    assigned = TX.renumber_by_smallest_member(km.transform(feats).select("theme", "cluster"), "theme", "cluster")
    assigned = assigned.checkpoint()
    tokens = (sentences.join(assigned, "theme").select("cluster", F.explode("tokens").alias("token"))
              .groupBy("cluster", "token").agg(F.count("*").alias("n")))
    label = F.create_map(*[F.lit(x) for pair in name_clusters(tokens, names).items() for x in pair])[F.col("cluster")]
    labels = counts.join(assigned, "theme").select("theme", "occurrences", label.alias("cluster_name"))
    out = out or f"{run_dir(spark, 'theme_labels')}/theme_labels"
    write_table(labels, out)
    return spark.read.parquet(out)


def theme_label_quality(spark: SparkSession, root: str, labels: DataFrame | None = None) -> DataFrame:
    """How well the theme clusters agree with hand-labelled themes, and the names that would fit best.

    ``labels`` holds ``theme`` and ``cluster_name``; by default the result of
    :func:`theme_labels`.  ``suggested_name`` gives every cluster another name
    so that as many reviewed themes as possible keep their hand label.
    """
    labels = (labels if labels is not None else theme_labels(spark, root)).select("theme", "cluster_name")
    hand = F.upper(F.regexp_replace("label", r"(?U)^\s+|\s+$", ""))
    reviews = (read_table(spark, root, "theme_reviews").select("theme", hand.alias("hand"))
               .where(F.col("hand").isin(*NAME_TOKENS)).distinct())
    per_name = [F.count_if(F.col("hand") == name).alias(name.lower()) for name in NAME_TOKENS]
    # One row per cluster, so at most as many as there are names.
    counts = (labels.join(bounded_broadcast(reviews), "theme", "left").groupBy("cluster_name")
              .agg(*per_name, F.count_if(F.col("hand") == F.col("cluster_name")).alias("agreed")).orderBy("cluster_name").collect())
    best = max(permutations(NAME_TOKENS, len(counts)), key=lambda names: sum(r[n.lower()] for r, n in zip(counts, names)))
    rows = []
    for r, suggested in zip(counts, best):
        n = r["economic"] + r["social"] + r["political"]
        rows.append((r["cluster_name"], r["economic"], r["social"], r["political"], r["agreed"] / n if n else None, suggested))
    return spark.createDataFrame(rows, "cluster_name string, economic bigint, social bigint, political bigint, "
                                       "agreement double, suggested_name string")


def _theme_vectors(spark: SparkSession, root: str) -> DataFrame:
    themes = _with_tokens(theme_counts_table(spark, root)).select("theme", F.transform("tokens", F.lower).alias("terms"))
    return TX.theme_tfidf_vectors(themes, "theme", "terms")


def theme_kmeans(spark: SparkSession, root: str, k: int = 10, seed: int = 42) -> DataFrame:
    """k-means (k = 10) of themes on the TF-IDF vectors of their tokens; clusters numbered by smallest theme."""
    vecs = _theme_vectors(spark, root)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vecs)
    assigned = model.transform(vecs).select("theme", "cluster")
    return TX.renumber_by_smallest_member(assigned, "theme", "cluster")


def theme_pca(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Coordinates of the centred theme TF-IDF vectors on their first ``k`` principal axes.

    Each axis is signed so that its largest-magnitude entry is positive.
    """
    vecs = _theme_vectors(spark, root)
    centred = StandardScaler(withMean=True, withStd=False, inputCol="features", outputCol="centred") \
        .fit(vecs).transform(vecs)
    model = PCA(k=k, inputCol="centred", outputCol="pcs").fit(centred)
    pc = model.pc.toArray()
    signs = [1.0 if pc[abs(pc[:, j]).argmax(), j] >= 0 else -1.0 for j in range(pc.shape[1])]
    arr = vector_to_array("pcs")
    return model.transform(centred).select(
        "theme", *[(arr[j] * F.lit(signs[j])).alias(f"pc{j + 1}") for j in range(k)])
