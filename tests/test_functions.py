import datetime as dt

from pyspark.sql import functions as F

from geopulse.functions import parse as P
from geopulse.functions.calendar import calendar_fields, cyclical_columns
from geopulse.functions.text import clean_text, theme_tokens


def test_parse_date_rejects_malformed(spark):
    df = spark.createDataFrame([("20240105",), ("2024xx01",), ("",), ("20241301",), ("2024011",), (None,)], "s string")
    got = [r[0] for r in df.select(P.parse_date("s")).collect()]
    assert got == [dt.date(2024, 1, 5), None, None, None, None, None]


def test_split_list_drops_empty_pieces(spark):
    df = spark.createDataFrame([("A;B;",), (";;",), (None,)], "s string")
    got = [r[0] for r in df.select(P.split_list("s", ";")).collect()]
    assert got == [["A", "B"], [], None]


def test_primary_country_is_first_location_country(spark):
    df = spark.createDataFrame([("1#X",), ("1#Brazil#BR#BR#-10#-55#BR;1#Paris#FR#FR#1#2#FR",), (None,)], "s string")
    got = [r[0] for r in df.select(P.primary_country("s")).collect()]
    assert got == [None, "BR", None]


def test_tone_fields_and_event_ids(spark):
    df = spark.createDataFrame([("-2.0,1.0,3.0,49.9,20,0", "101,,abc,102")], "t string, e string")
    r = df.select(P.tone_average("t"), P.tone_negative("t"), P.tone_polarity("t"), P.event_ids("e")).first()
    assert (r[0], r[1], r[2]) == (-2.0, 3.0, 49.9)
    assert r[3] == [101, None, 102]


def test_calendar_golden_values(spark):
    df = spark.createDataFrame([(dt.date(2024, 8, 14),)], "d date")
    f = calendar_fields(F.col("d"), "mon0")
    r = df.select(*[c.alias(n) for n, c in f.items()], F.dayofweek("d").alias("sun1"),
                  *cyclical_columns(F.col("d"), "mon0")).first()
    assert (r.day, r.week, r.month, r.year, r.weekday, r.sun1) == (14, 33, 8, 2024, 2, 4)
    expected = [0.299363, -0.954139, -0.748511, -0.663123, -0.866025, -0.5, 0.587785, -0.809017, 0.974928, -0.222521]
    got = [r.day_sin, r.day_cos, r.week_sin, r.week_cos, r.month_sin, r.month_cos, r.year_sin, r.year_cos,
           r.weekday_sin, r.weekday_cos]
    assert [round(x, 6) for x in got] == expected


def test_clean_text_example_and_idempotence(spark):
    df = spark.createDataFrame([("De-escalate  (military) 2x",), ("Émeute  à Paris!",)], "s string")
    once = df.select(clean_text("s").alias("c"))
    twice = once.select(clean_text("c").alias("c"))
    assert [r.c for r in once.collect()] == ["deescalate military x", "meute paris"]
    assert [r.c for r in once.collect()] == [r.c for r in twice.collect()]


def test_theme_tokens_drop_noise_and_stop_words(spark):
    df = spark.createDataFrame([("TAX_FNCACT_JUDGE",), ("WB_1234_THE_OF_TRADE",), ("EPU__GENERAL",)], "t string")
    got = [r[0] for r in df.select(theme_tokens("t")).collect()]
    assert got == [["FNCACT", "JUDGE"], ["1234", "TRADE"], []]
