"""Links from crawled index pages.

Anchors are found with the standard-library HTML parser, so markup inside
comments, scripts and attribute values is not mistaken for a link.  The
parser runs in an Arrow-batched pandas UDF; filtering, numbering and URL
building stay in Spark.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from geopulse.session import ship_package


class _AnchorCollector(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for name, value in attrs:
                if name == "href":
                    self.hrefs.append(value if value is not None else "")
                    break

    handle_startendtag = handle_starttag


def anchor_hrefs(html: str | None) -> list[str]:
    """``href`` of every ``a`` element in document order."""
    if html is None:
        return []
    p = _AnchorCollector()
    p.feed(html)
    p.close()
    return p.hrefs


def _hrefs(html: pd.Series) -> pd.Series:
    return html.map(anchor_hrefs)


def extract_links(pages: DataFrame, html_col: str, base_url: str, suffix: str,
                  id_col: str = "page_id") -> DataFrame:
    """One row per anchor whose target ends with ``suffix``: its 1-based position and absolute link."""
    ship_package(pages.sparkSession)
    hrefs_udf = pandas_udf(_hrefs, "array<string>")
    hrefs = pages.select(id_col, hrefs_udf(F.col(html_col)).alias("__h"))
    kept = hrefs.select(id_col, F.filter("__h", lambda h: h.endswith(F.lit(suffix))).alias("__k"))
    return kept.select(id_col, F.posexplode("__k").alias("__pos", "__href")).select(
        id_col, (F.col("__pos") + 1).cast("int").alias("position"),
        F.concat(F.lit(base_url), F.col("__href")).alias("link"))
