"""The skew-safe ordered operator equals the plain window over a hot key split across partitions."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from geopulse.operators.sequence import ordered_features


def test_ordered_features_equal_windows(spark):
    base = dt.date(2024, 1, 1)
    rows = []
    for i in range(3000):  # key H holds most rows; copies share (day, id) and all values
        key = "H" if i % 10 else ("A" if i % 20 else (None if i % 30 == 0 else "B"))
        day = base + dt.timedelta(days=i // 40)
        ident = i // 2 if key == "H" else 100000 + i
        v = None if ident % 97 == 0 else float((ident * 37) % 23) - 11.0
        rows.append((key, day, ident, v))
    df = spark.createDataFrame(rows, "k string, d date, id bigint, v double")
    got = ordered_features(df, "k", ["d", "id"], {"v": [1, 7]}, {"v": 7}, partitions=13)
    w = Window.partitionBy("k").orderBy("d", "id")
    w7 = w.rowsBetween(-6, 0)
    want = df.select("k", "d", "id", "v", F.lag("v", 1).over(w).alias("v_lag1"), F.lag("v", 7).over(w).alias("v_lag7"),
                     F.when(F.count("v").over(w7) == 7, F.avg("v").over(w7)).alias("v_roll7"),
                     F.row_number().over(w).alias("__pos"), F.count(F.lit(1)).over(Window.partitionBy("k")).alias("__n"))
    cols = ["k", "d", "id", "v", "v_lag1", "v_lag7", "__pos", "__n"]
    r = F.round("v_roll7", 9).alias("v_roll7")
    a = got.select(*cols, r)
    b = want.select(*cols, r)
    assert a.count() == b.count() == 3000 and a.where("k is null").count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
