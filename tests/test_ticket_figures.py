"""Ticket figures against reference SQL, plus duration rules on built rows."""

import pytest
from pyspark.sql import functions as F

from opsledger.plans import tickets as tk
from tests.conftest import assert_same_rows, duck

CASES = [
    (tk.tickets_with_known_resolution, tk.KNOWN_RESOLUTION_SQL),
    (tk.avg_resolution_by_status, tk.AVG_BY_STATUS_SQL),
    (tk.tickets_per_staff, tk.TICKETS_PER_STAFF_SQL),
    (tk.tickets_monthly, tk.TICKETS_PER_MONTH_SQL),
    (tk.resolution_histogram, tk.HISTOGRAM_SQL),
    (tk.sla_compliance, tk.SLA_SQL),
    (tk.resolution_percentiles, tk.PERCENTILES_SQL),
    (tk.staff_sla_scorecard, tk.STAFF_SCORECARD_SQL),
    (tk.category_resolution_summary, tk.CATEGORY_SUMMARY_SQL),
    (tk.monthly_sla_trend, tk.MONTHLY_SLA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(sql, root))


TICKETS = [
    (1, "s1", "Resolved", "net", "2024-01-01 23:00:00", "2024-01-02 01:00:00"),
    (2, "s1", "Resolved", "net", "2024-01-01 12:00:00", "2024-01-01 11:00:00"),
    (3, "s2", "Resolved", "app", "2024-01-10 00:00:00", "2024-01-17 23:00:00"),
    (4, "s2", "Pending", "app", "2024-03-01 00:00:00", "2024-03-09 00:00:00"),
    (5, None, "Open", "app", "2024-03-02 00:00:00", None),
]
SCHEMA = "id bigint, staff string, status string, category string, opened_date string, closed_date string"


def test_strict_durations_and_figures(spark):
    t = spark.createDataFrame(TICKETS, SCHEMA)
    days = {r.id: r.resolution_days for r in tk.with_days(t).collect()}
    assert days == {1: 0, 2: -1, 3: 7, 4: 8, 5: None}
    avg = {r.status: r.avg_resolution_days for r in tk.avg_by_status(t).collect()}
    assert avg == {"Resolved": 2.0, "Pending": 8.0, "Open": None}
    bins = sorted((r.bin_start, r.bin_end, r.tickets) for r in tk.histogram(t).collect())
    assert bins == [(-1, 0, 1), (0, 1, 1), (7, 8, 1), (8, 9, 1)]
    row = tk.sla(t).first()
    assert (row.known_durations, row.compliant, row.compliance, row.compliance_percent) == (4, 3, 0.75, 75)
    p = tk.percentiles(t).first()
    assert (p.p50_days, p.p75_days, p.p90_days) == (3, 7, 7)


def test_empty_durations_give_zero_percentiles_and_null_sla(spark):
    t = spark.createDataFrame([(1, "s", "Open", "c", "2024-01-01", None)], SCHEMA)
    p = tk.percentiles(t).first()
    assert (p.p50_days, p.p75_days, p.p90_days) == (0, 0, 0)
    row = tk.sla(t).first()
    assert row.known_durations == 0 and row.compliance is None and row.compliance_percent is None
    assert tk.histogram(t).count() == 0


def test_malformed_stored_date_fails_naming_the_ticket(spark):
    t = spark.createDataFrame([(77, "s", "Open", "c", None, "2024/01/05")], SCHEMA)
    with pytest.raises(Exception, match="ticket 77"):
        tk.with_days(t).collect()


def test_lenient_durations_retry_date_only(spark):
    rows = [(1, None, None, None, "2024-3-5", "2024-3-7"),
            (2, None, None, None, "2024-03-05T10:00:00+02:00", "2024-03-06T09:00:00Z"),
            (3, None, None, None, "2024-03-05T10:00:00+02:00", "2024-03-06 09:00:00"),
            (4, None, None, None, "2024-3-5", "2024-03-07 12:00:00"),
            (5, None, None, None, "", "2024-03-07"),
            (6, None, None, None, "2024-03-05 12:00:00", "2024-03-05 11:00:00")]
    t = spark.createDataFrame(rows, SCHEMA)
    got = {r.id: r.resolution_days for r in tk.lenient_days(t).collect()}
    assert got == {1: 2, 2: 1, 3: None, 4: None, 5: None, 6: -1}


def test_approx_percentiles_stay_within_rank_bound(spark, sf_small):
    exact = tk.resolution_percentiles(spark, sf_small).first()
    approx = tk.resolution_percentiles_approx(spark, sf_small).first()
    days = sorted(r.resolution_days for r in tk.tickets_with_known_resolution(spark, sf_small).collect())
    n = len(days)
    for q, name in zip([0.5, 0.75, 0.9], ["p50_days", "p75_days", "p90_days"]):
        value = getattr(approx, name)
        ranks = [i for i, v in enumerate(days) if v == value]
        assert ranks and min(abs(r - q * (n - 1)) for r in ranks) <= 0.01 * n
        assert abs(value - getattr(exact, name)) <= max(1, abs(getattr(exact, name)))


def test_anomalies(spark):
    rows = [(1, "s", " open ", "c", "2024-01-05", "2024-01-01"),
            (2, "s", "Resolved", "c", "2023-01-01", "2024-06-01"),
            (3, "s", "Resolved", "c", "2024-01-01", "junk")]
    t = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.id, r.anomaly) for r in tk.date_anomalies(t).collect())
    assert got == [(1, "closed_before_opened"), (1, "open_with_close_date"),
                   (2, "over_a_year"), (3, "unparsable_date")]
