"""Text features: TF-IDF weights, word vectors and pooled theme vectors."""

from __future__ import annotations


from pyspark.ml.feature import CountVectorizer, ElementwiseProduct, IDF, Normalizer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tfidf(docs: DataFrame, id_col: str, terms_col: str, max_terms: int, ids_unique: bool = False) -> DataFrame:
    """TF-IDF weights over the ``max_terms`` most frequent terms, L2-normalised per document.

    weight = count * (ln((1 + N) / (1 + df)) + 1).  Returns one row per
    document and vocabulary term it contains: ``id_col, term, weight``.  The
    vocabulary is a bounded top-k, broadcast into a semi join; every other
    step is an aggregation, so no document is ever gathered whole.
    """
    pairs = docs.select(id_col, F.explode(terms_col).alias("term"))
    counts = pairs.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("count"))
    n_docs = docs.count() if ids_unique else docs.select(id_col).distinct().count()
    totals = counts.groupBy("term").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("df"))
    vocab = totals.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_terms)
    idf = F.log((F.lit(1.0 + n_docs)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    scored = counts.join(F.broadcast(vocab.select("term", idf.alias("idf"))), "term") \
                   .select(id_col, "term", (F.col("count") * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(id_col)))
    return scored.select(id_col, "term", (F.col("w") / norm).alias("weight"))


def train_word_vectors(sentences: DataFrame, tokens_col: str, order_col: str, size: int = 100,
                       window: int = 5, min_count: int = 1, seed: int = 42):
    """Fit MLlib Word2Vec (skip-gram) on token sentences in a fixed order, so a seed reproduces it."""
    ordered = sentences.select(order_col, tokens_col).orderBy(order_col).coalesce(1)
    w2v = Word2Vec(vectorSize=size, windowSize=window, minCount=min_count, seed=seed,
                   inputCol=tokens_col, outputCol="__vec", numPartitions=1)
    return w2v.fit(ordered)


def word_vectors(model) -> DataFrame:
    """``token, vector`` (array of doubles) of a fitted Word2Vec model."""
    return model.getVectors().select(F.col("word").alias("token"), vector_to_array("vector").alias("vector"))


def mean_pool(items: DataFrame, id_col: str, tokens_col: str, vectors: DataFrame, size: int) -> DataFrame:
    """Mean of the vectors of each item's known tokens; a zero vector when none is known.

    Tokens are exploded and joined to the vector table (broadcast when small),
    and the mean is a grouped ``Summarizer`` aggregate, computed partially
    before the shuffle.
    """
    from pyspark.ml.functions import array_to_vector
    vecs = vectors.select(F.col("token").alias("__t"), array_to_vector("vector").alias("__v"))
    exploded = items.select(id_col, F.explode(tokens_col).alias("__t"))
    known = exploded.join(vecs, "__t")
    pooled = known.groupBy(id_col).agg(Summarizer.mean(F.col("__v")).alias("vector"))
    return (items.select(id_col).distinct().join(pooled, id_col, "left")
                 .select(id_col, F.when(F.col("vector").isNotNull(), vector_to_array("vector"))
                                 .otherwise(F.array(*[F.lit(0.0)] * size)).alias("vector")))


def theme_tfidf_vectors(themes: DataFrame, id_col: str, terms_col: str) -> DataFrame:
    """Sparse TF-IDF vectors (``features``) of short documents, L2-normalised.

    Uses the same weighting as ``tfidf``: MLlib's IDF is ln((1+N)/(1+df)), so
    the vectors are scaled by IDF + 1 with an element-wise product.  The
    scaling vector has one entry per term, a bounded vocabulary.
    """
    n_terms = themes.select(F.explode(terms_col)).distinct().count()
    cv = CountVectorizer(inputCol=terms_col, outputCol="__tf", minDF=1.0, vocabSize=max(1, n_terms)).fit(themes)
    tf = cv.transform(themes)
    idf_model = IDF(inputCol="__tf", outputCol="__idf", minDocFreq=0).fit(tf)
    scale = Vectors.dense(idf_model.idf.toArray() + 1.0)
    weighted = ElementwiseProduct(scalingVec=scale, inputCol="__tf", outputCol="__w").transform(tf)
    return Normalizer(p=2.0, inputCol="__w", outputCol="features").transform(weighted).select(id_col, "features")


def renumber_by_smallest_member(assigned: DataFrame, member_col: str, cluster_col: str) -> DataFrame:
    """Renumber clusters 0..k-1 in the order of each cluster's smallest member."""
    firsts = assigned.groupBy(cluster_col).agg(F.min(member_col).alias("__first"))
    order = firsts.select(cluster_col, (F.row_number().over(Window.orderBy("__first")) - 1).alias("__new"))
    return (assigned.join(F.broadcast(order), cluster_col)
                    .select(member_col, F.col("__new").cast("int").alias(cluster_col)))


