"""The corpus pipeline as a whole, on made-up documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus_operators import odd_rows, prose


def test_pipeline_over_odd_rows(spark, scratch):
    article = prose(200, 300)
    rows = [(i, t, lang, source, 1.5) for i, t, lang, source, *_ in odd_rows()]
    rows += [(300, article, "en", "a", None), (301, article, "en", "a", None), (302, article + " end", "en", "b", None)]
    rows += [(400 + i, prose(400 + i, 120 + i), "en", "a", 2.0) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, `n.chars` double")
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    left, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, left, scratch)
        assert left.columns == columns, name
    result = corpus_pipeline.run(spark, scratch)
    ids = {r.doc_id for r in result.select("doc_id").distinct().collect()}
    assert ids <= {r[0] for r in rows} and len(ids & {300, 301, 302}) <= 1
    texts = {r[0]: r[1] for r in rows}
    assert all(r.decoded.split() for r in result.where(F.length("decoded") > 0).collect()) and all(texts[i] for i in ids)


def test_pipeline_over_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, `n.chars` double")
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
