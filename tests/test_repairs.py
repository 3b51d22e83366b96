"""Inputs that once gave wrong results.  All rows and archives are made up for the tests."""

import io
import os
import zipfile

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.operators.alerts import regression_metrics
from geopulse.operators.joins import series_by_name
from geopulse.operators.records import with_record_id
from geopulse.operators.text import theme_tfidf_vectors
from geopulse.plans.themes import NAME_TOKENS, name_clusters
from geopulse.sources.csv_io import read_csv, write_csv
from geopulse.sources.feeds import read_documents_tsv


def damaged_archives(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("20240101.export.CSV", os.urandom(500).hex().encode())
    rows = []
    for i in range(8):
        data = bytearray(buf.getvalue())
        data[60 + 20 * i:70 + 20 * i] = b"\xff" * 10  # inside the compressed data
        rows.append((f"2024010{i + 1}.export.CSV.zip", "events", pd.Timestamp("2024-01-09", tz="UTC"), bytes(data)))
    return spark.createDataFrame(pd.DataFrame(rows, columns=["file_name", "feed", "landed_at", "content"]))


def test_r_squared_of_constant_series_is_null(spark):
    rows = spark.createDataFrame([("A", 0.1, 0.2), ("A", 0.1, 0.1), ("A", 0.1, 0.3)], "country string, y_real double, y_pred double")
    assert regression_metrics(rows, ["country"]).first().r2 is None


def test_csv_keeps_spaces_and_empty_strings(spark, scratch):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType())])
    rows = [(" x ", 1), ("two\nlines, \"quoted\"", 4), ("", 2), (None, 3), ("y", None)]
    write_csv(spark.createDataFrame(rows, schema), f"{scratch}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/csv", schema).collect()), key=str) == sorted(rows, key=str)


def test_names_ignore_any_outer_white_space(spark):
    index = spark.createDataFrame([("GM", 1.0)], "country string, score double")
    countries = spark.createDataFrame([("GM", "Germany")], "fips string, country_name string")
    assert series_by_name(index, spark.createDataFrame([("\t germany\n",)], "name string"), countries).count() == 1


def test_document_files_with_different_headers(spark, scratch):
    for name, lines in (("a", "DATE\tNUMARTS\tTHEMES\n20240101\t3\tA;"), ("b", "THEMES\tDATE\tNUMARTS\nB;\t20240102\t7")):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(lines + "\n")
    rows = read_documents_tsv(spark, scratch).select("DATE", "NUMARTS", "THEMES", "TONE").collect()
    assert sorted(map(tuple, rows)) == [("20240101", 3, "A;", None), ("20240102", 7, "B;", None)]


def test_record_ids_follow_content(spark, scratch):
    rows = spark.createDataFrame([(f"{i % 40}", i % 3) for i in range(300)], "a string, b int")
    ids = []
    for files in (1, 5):
        rows.repartition(files).write.parquet(f"{scratch}/{files}")
        ids.append(sorted(r.record_id for r in with_record_id(spark.read.parquet(f"{scratch}/{files}")).collect()))
    assert ids[0] == ids[1] and len(set(ids[0])) == 300


def test_cluster_names_come_from_tokens(spark):
    found = {"ECONOMIC": [("econ", 5), ("tax", 3), ("war", 1)], "SOCIAL": [("health", 4), ("x", 9)], "POLITICAL": [("war", 9), ("econ", 2)]}
    for numbers in ((0, 1, 2), (2, 0, 1)):
        rows = [(n, token, count) for n, tokens in zip(numbers, found.values()) for token, count in tokens]
        table = spark.createDataFrame(rows, "cluster int, token string, n long")
        assert name_clusters(table, NAME_TOKENS) == dict(zip(numbers, found))


def test_theme_vectors_know_every_term(spark):
    themes = spark.createDataFrame([(str(i), [f"t{i}", "all"]) for i in range(50)], "theme string, terms array<string>")
    assert theme_tfidf_vectors(themes, "theme", "terms").select("features").first().features.size == 51
    assert themes.select(F.explode("terms")).distinct().count() == 51
