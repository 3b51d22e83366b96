"""Lazy building blocks shared by several jobs: allowed countries, silver events, the index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopulse.operators import documents as D
from geopulse.operators import events as E
from geopulse.sources.tables import read_documents, read_events


def document_countries(spark: SparkSession, root: str, k: int = D.TOP_COUNTRIES,
                       ascending: bool = False, cutoff: str = D.DOCUMENT_CUTOFF) -> DataFrame:
    """The ``k`` countries with the most (or fewest) filtered documents."""
    return D.top_countries(D.filter_documents(read_documents(spark, root), cutoff), k, ascending)


def silver_events(spark: SparkSession, root: str, cutoff: str = E.EVENT_CUTOFF,
                  countries: DataFrame | None = None) -> DataFrame:
    """Events in the top document countries, dated after the cutoff (lazy).

    ``countries`` is the country table written by ``top_document_countries``
    (a ``country`` column, at most 50 rows); by default it is computed here.
    """
    allowed = countries if countries is not None else document_countries(spark, root)
    return E.events_silver(read_events(spark, root), allowed, cutoff)


def stability_index(spark: SparkSession, root: str, countries: DataFrame | None = None) -> DataFrame:
    """The daily stability index as a lazy plan: ``event_date, country, goldstein_wa, tone_wa``."""
    return E.daily_index(E.clean_events(silver_events(spark, root, countries=countries)))
