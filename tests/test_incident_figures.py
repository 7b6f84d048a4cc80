"""Incident figures against reference SQL, on the generated tables and the odd rows."""

import pytest

from opsledger.plans import incidents as inc
from tests.conftest import assert_same_rows, duck

CASES = [
    (inc.incidents_monthly, inc.INCIDENTS_PER_MONTH_SQL),
    (inc.incidents_daily, inc.INCIDENTS_PER_DAY_SQL),
    (inc.incident_trend, inc.INCIDENT_TREND_SQL),
    (inc.severity_trend, inc.SEVERITY_TREND_SQL),
    (inc.top_categories, inc.TOP_TYPES_SQL),
    (inc.top_category_incidents, inc.TOP_TYPE_INCIDENTS_SQL),
    (inc.top_category_trend, inc.TOP_TYPE_TREND_SQL),
    (inc.status_breakdown, inc.STATUS_SHARES_SQL),
    (inc.severity_breakdown, inc.SEVERITY_COUNTS_SQL),
    (inc.incident_kpis, inc.INCIDENT_KPIS_SQL),
    (inc.distinct_months, inc.DISTINCT_MONTHS_SQL),
    (inc.incidents_ordered, inc.INCIDENT_LISTING_SQL),
    (inc.incidents_by_type, inc.PHISHING_LISTING_SQL),
    (inc.incident_type_severity_matrix, inc.TYPE_SEVERITY_COUNTS_SQL),
    (inc.open_incidents_by_severity, inc.OPEN_BY_SEVERITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(sql, root))
