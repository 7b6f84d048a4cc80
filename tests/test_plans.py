"""Plan checks: figures run without Python UDFs, read only the columns they
need, and never gather table-sized input into an unpartitioned window."""

import pytest

from opsledger.plans import datasets, incidents, tickets
from opsledger.sources import feeds
from opsledger.sources.tables import read_table

FIGURES = [incidents.incident_kpis, incidents.incident_trend, incidents.top_category_trend,
           incidents.severity_trend, incidents.status_breakdown, tickets.sla_compliance,
           tickets.staff_sla_scorecard, tickets.resolution_percentiles, tickets.resolution_histogram,
           datasets.source_governance_summary, datasets.size_class_counts]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", FIGURES, ids=[f.__name__ for f in FIGURES])
def test_no_python_and_no_global_window(spark, sf_tiny, job):
    plan = _plan(job(spark, sf_tiny))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "Window" not in plan


def test_scan_reads_only_needed_columns(spark, sf_tiny):
    plan = incidents.incident_kpis(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "struct<severity:string,status:string,reported_date:string>" in plan


def test_snapshot_scan_skips_other_exports(spark, sf_tiny):
    feed = read_table(spark, sf_tiny, "incident_feed")
    lines = feeds.snapshot(feed, feeds.latest_export_date(feed))
    first = lines.agg({"file_name": "min"}).first()[0]
    scan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert f">= {first})" in scan
