"""Fixed schemas of the two news feeds and of the tables derived from them.

Schemas are always applied, never inferred: raw feed files carry no types,
and an inferred schema would change with the sample it was inferred from.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _actor(prefix: str) -> list[tuple[str, T.DataType]]:
    # Ten descriptive fields per actor, in feed order.
    names = ["Code", "Name", "CountryCode", "KnownGroupCode", "EthnicCode", "Religion1Code",
             "Religion2Code", "Type1Code", "Type2Code", "Type3Code"]
    return [(prefix + n, _S) for n in names]


def _geo(prefix: str) -> list[tuple[str, T.DataType]]:
    # Seven place fields per geography block, in feed order.
    return [(prefix + "Type", _I), (prefix + "FullName", _S), (prefix + "CountryCode", _S),
            (prefix + "ADM1Code", _S), (prefix + "Lat", _D), (prefix + "Long", _D),
            (prefix + "FeatureID", _S)]


# The 58 columns of the daily event export, by position.
EVENT_FIELDS: list[tuple[str, T.DataType]] = (
    [("GLOBALEVENTID", _L), ("SQLDATE", _S), ("MonthYear", _S), ("Year", _I), ("FractionDate", _D)]
    + _actor("Actor1") + _actor("Actor2")
    + [("IsRootEvent", _I), ("EventCode", _S), ("EventBaseCode", _S), ("EventRootCode", _S),
       ("QuadClass", _I), ("GoldsteinScale", _D), ("NumMentions", _L), ("NumSources", _L),
       ("NumArticles", _L), ("AvgTone", _D)]
    + _geo("Actor1Geo_") + _geo("Actor2Geo_") + _geo("ActionGeo_")
    + [("DATEADDED", _S), ("SOURCEURL", _S)]
)

EVENT_COLUMNS: list[str] = [n for n, _ in EVENT_FIELDS]

EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# The columns of the daily document (knowledge graph) file, as named in its header.
DOCUMENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("DATE", _S), ("NUMARTS", _L), ("COUNTS", _S), ("THEMES", _S), ("LOCATIONS", _S),
    ("PERSONS", _S), ("ORGANIZATIONS", _S), ("TONE", _S), ("CAMEOEVENTIDS", _S),
    ("SOURCES", _S), ("SOURCEURLS", _S),
]

DOCUMENT_COLUMNS: list[str] = [n for n, _ in DOCUMENT_FIELDS]

DOCUMENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in DOCUMENT_FIELDS])

SILVER_EVENT_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("event_date", T.DateType(), True)])

INDEX_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType(), True),
    T.StructField("country", _S, True),
    T.StructField("goldstein_wa", _D, True),
    T.StructField("tone_wa", _D, True),
])

# Measures every numeric profile of the event table covers, in report order.
EVENT_MEASURES = ["GoldsteinScale", "NumMentions", "NumSources", "NumArticles", "AvgTone"]
