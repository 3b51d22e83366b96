"""Reusable operators that jobs compose: TSV readers, key filters, means, lags, prediction stacking."""

import datetime as dt
import os

from geopulse.operators import alerts as AL
from geopulse.operators import timeseries as TS
from geopulse.operators.aggregate import column_means, distinct_keys
from geopulse.operators.joins import keep_supported_keys, keep_top_keys
from geopulse.operators.select import select_series
from geopulse.schemas import EVENT_COLUMNS
from geopulse.sources.feeds import read_documents_tsv, read_events_tsv
from geopulse.sources.tables import read_table


def test_event_tsv_by_position_ignores_quotes(spark, scratch):
    fields = [""] * 58
    fields[0], fields[1], fields[6], fields[30], fields[31], fields[57] = "7", "20240105", 'A "quoted', "2.5", "3", "u"
    path = os.path.join(scratch, "20240105.export.CSV")
    with open(path, "w") as f:
        f.write("\t".join(fields) + "\n" + "\t".join(["x"] + fields[1:]) + "\n")
    rows = read_events_tsv(spark, path).collect()
    assert rows[0].GLOBALEVENTID == 7 and rows[0].Actor1Name == 'A "quoted' and rows[0].GoldsteinScale == 2.5
    assert rows[0].NumMentions == 3 and rows[0].SOURCEURL == "u" and rows[0].Actor1Code is None
    assert rows[1].GLOBALEVENTID is None and len(rows[0]) == len(EVENT_COLUMNS)


def test_document_tsv_by_header_name(spark, scratch):
    path = os.path.join(scratch, "20240105.gkg.csv")
    with open(path, "w") as f:
        f.write("THEMES\tNUMARTS\tDATE\n" "A;B;\t4\t20240105\n" "\tx\t20240106\n")
    rows = read_documents_tsv(spark, path).orderBy("DATE").collect()
    assert (rows[0].DATE, rows[0].NUMARTS, rows[0].THEMES, rows[0].TONE) == ("20240105", 4, "A;B;", None)
    assert rows[1].THEMES is None and rows[1].NUMARTS is None


def test_key_filters(spark):
    df = spark.createDataFrame([("a",)] * 3 + [("b",)] * 2 + [("c",), (None,)], "k string")
    assert sorted(r.k for r in keep_top_keys(df, "k", 2).collect()) == ["a"] * 3 + ["b"] * 2
    assert sorted(r.k for r in keep_supported_keys(df, "k", 2).collect()) == ["a"] * 3 + ["b"] * 2
    assert sorted(r.k for r in keep_supported_keys(df, "k", 2, keep=False).collect() if r.k) == ["c"]
    assert sorted(r.k for r in distinct_keys(df, "k").collect()) == ["a", "b", "c"]


def test_means_series_and_lags(spark):
    d = [dt.date(2024, 1, i) for i in (1, 2, 5)]
    df = spark.createDataFrame([("US", d[0], 1.0), ("US", d[1], None), ("US", d[2], 5.0), ("FR", d[0], 2.0)],
                               "country string, event_date date, y double")
    assert column_means(df, ["y"]).first().avg_y == 8.0 / 3
    assert select_series(df, "country", "US", "event_date", d[2]).count() == 1
    lags = TS.with_lags(df, "country", "event_date", {"y": [1, 2]}).where("country = 'US'").orderBy("event_date").collect()
    assert [(r.y_lag1, r.y_lag2) for r in lags] == [(None, None), (1.0, None), (None, 1.0)]


def test_stack_predictions(spark):
    d = dt.date(2024, 1, 1)
    tr = spark.createDataFrame([("US", d, 1.0, 1.5)], "country string, event_date date, y_pred double, y_real double")
    fu = spark.createDataFrame([("US", d + dt.timedelta(days=1), 2.0)], "country string, event_date date, y_pred double")
    out = AL.stack_predictions(tr, tr.limit(0), fu).orderBy("event_date").collect()
    assert [(r.part, r.y_real) for r in out] == [("train", 1.5), ("future", None)]


def test_merge_schema_on_read(spark, scratch):
    root = os.path.join(scratch, "t")
    spark.createDataFrame([(1,)], "a int").write.parquet(os.path.join(root, "feat.parquet", "p=1"))
    spark.createDataFrame([(2, 3)], "a int, b int").write.parquet(os.path.join(root, "feat.parquet", "p=2"))
    df = read_table(spark, root, "feat", merge_schema=True)
    assert set(df.columns) == {"a", "b", "p"}


def test_command_line_lists_and_runs_jobs(spark, data_root, capsys):
    from geopulse.__main__ import jobs, main
    table = jobs()
    assert {"daily_stability_index", "stability_forecast", "daily_refresh"} <= set(table)
    assert main(["top_document_countries", os.path.join(data_root, "sf0.001"), "--rows", "2"]) == 0
    assert "doc_count" in capsys.readouterr().out


def test_series_by_country_name_matches_names_not_codes(spark, sf001):
    from pyspark.sql import functions as F

    from geopulse.plans import series
    from geopulse.plans.common import stability_index
    codes = spark.read.parquet(os.path.join(sf001, "country_codes.parquet"))
    first = codes.orderBy("fips").first()
    names = [f"  {first.country_name.upper()} ", first.fips, "Atlantis"]
    got = series.series_by_country_name(spark, sf001, names)
    want = stability_index(spark, sf001).where(F.col("country") == first.fips)
    assert {r.name for r in got.collect()} <= {names[0]}
    assert got.count() == want.count()
