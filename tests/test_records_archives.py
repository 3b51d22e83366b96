import datetime as dt
import io
import os
import zipfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from geopulse.operators.records import with_record_id
from geopulse.sources.feeds import read_documents_tsv


def test_record_ids_distinct_and_stable(spark, scratch):
    path = os.path.join(scratch, "docs.parquet")
    table = pa.table({"DATE": ["20240101"] * 3 + ["20240102"], "THEMES": ["A;", "A;", "A;", "B;"]})
    pq.write_table(table, path, row_group_size=1)
    first = with_record_id(spark.read.parquet(path)).select("record_id").collect()
    ids = [r[0] for r in first]
    assert len(set(ids)) == 4 and all(ids)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1")
    try:
        again = [r[0] for r in with_record_id(spark.read.parquet(path)).select("record_id").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(again) == sorted(ids)


def test_content_ids_for_in_memory_rows(spark):
    df = spark.createDataFrame([("x", 1), ("x", 1), ("y", 2)], "a string, b int")
    ids = [r.record_id for r in with_record_id(df).collect()]
    assert len(set(ids)) == 3


def _zip(name: str, data: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(name, data)
    return buf.getvalue()


def landed_files(area):
    return {os.path.relpath(os.path.join(d, f), area): open(os.path.join(d, f), "rb").read()
            for d, _, files in os.walk(area) for f in files if not f.startswith(".")}


def test_document_lines_by_header_name(spark, scratch):
    with open(f"{scratch}/m.csv", "w") as f:
        f.write("THEMES\tDATE\tNUMARTS\nA;B;\t20240101\t3\n\t20240102\tx\n")
    with open(f"{scratch}/n.csv", "w") as f:  # one column is not known, one has a line feed's neighbour in it
        f.write("DATE\tMOOD\tTONE\n20240103\tcalm\t1,2\r3\n")
    out = read_documents_tsv(spark, scratch, with_member=True).orderBy("DATE").collect()
    assert (out[0].DATE, out[0].THEMES, out[0].NUMARTS, out[0].TONE) == ("20240101", "A;B;", 3, None)
    assert (out[1].THEMES, out[1].NUMARTS) == (None, None)
    assert (out[2].DATE, out[2].TONE, out[2].member) == ("20240103", "1,2\r3", "n.csv") and len(out) == 3


def test_links_ignore_comments_scripts_and_attributes(spark):
    html = ('<a href="/one.e">x</a><!-- <a href="/hidden.e"> --><script>var s = "<a href=\'/js.e\'>";</script>'
            '<div title="<a href=/attr.e>"></div><A HREF="/two.e">y</A><a href="/no.zip">z</a><a href="/one.e">r</a>')
    from geopulse.sources.links import extract_links
    pages = spark.createDataFrame([(1, html)], "page_id bigint, html string")
    got = [(r.position, r.link) for r in extract_links(pages, "html", "https://h.example", "e").orderBy("position").collect()]
    assert got == [(1, "https://h.example/one.e"), (2, "https://h.example/two.e"), (3, "https://h.example/one.e")]


def test_content_ids_for_a_hot_copy_group(spark):
    rows = [("hot", 1)] * 3000 + [("x", i) for i in range(500)]
    a = with_record_id(spark.createDataFrame(rows, "a string, b int").repartition(9)).select("a", "b", "record_id")
    b = with_record_id(spark.createDataFrame(rows, "a string, b int").repartition(4)).select("a", "b", "record_id")
    ids = [r.record_id for r in a.collect()]
    assert len(set(ids)) == 3500
    assert a.exceptAll(b).count() == 0
