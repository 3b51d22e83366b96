"""Physical plans: no row-at-a-time Python, pushed-down filters, partitioned windows, partial aggregation."""

from geopulse.operators import documents as D
from geopulse.plans import series
from geopulse.plans.common import silver_events, stability_index
from geopulse.sources.tables import read_documents


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_has_no_python_and_pushes_filters(spark, sf001):
    plan = _plan(silver_events(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters" in plan


def test_windows_are_partitioned_by_country(spark, sf001):
    plan = _plan(series.stability_features(spark, sf001))
    assert "Window" in plan and "country" in plan


def test_theme_counts_aggregate_partially(spark, sf001):
    plan = _plan(D.theme_counts(D.theme_documents(read_documents(spark, sf001))))
    assert plan.count("HashAggregate") >= 2


def test_date_cutoff_reaches_the_scan(spark, sf001):
    plan = _plan(stability_index(spark, sf001))
    assert "GreaterThan(SQLDATE,20230813)" in plan and "GreaterThan(DATE,20230801)" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
