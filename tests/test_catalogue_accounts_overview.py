"""Catalogue, account and cross-domain jobs against reference SQL and built rows."""

import pytest

from opsledger.plans import accounts as ac
from opsledger.plans import datasets as ds
from opsledger.plans import overview as ov
from tests.conftest import assert_same_rows, duck

CASES = [
    (ds.dataset_governance_flags, ds.GOVERNANCE_FLAGS_SQL),
    (ds.archive_candidates, ds.ARCHIVE_LIST_SQL),
    (ds.size_by_source, ds.SIZE_PER_SOURCE_SQL),
    (ds.datasets_per_source, ds.ENTRIES_PER_SOURCE_SQL),
    (ds.size_class_counts, ds.SIZE_CLASSES_SQL),
    (ds.size_vs_rows, ds.POINTS_SQL),
    (ds.datasets_by_source, ds.IT_ENTRIES_SQL),
    (ds.dataset_uploads_monthly, ds.UPLOADS_MONTHLY_SQL),
    (ds.source_governance_summary, ds.SOURCE_SUMMARY_SQL),
    (ac.account_role_flags, ac.ROLE_FLAGS_SQL),
    (ac.role_entitlements, ac.ENTITLEMENTS_SQL),
    (ac.account_lookup, ac.LOOKUP_SQL),
    (ac.account_registration, ac.REGISTRATION_SQL),
    (ov.table_counts, ov.TABLE_COUNTS_SQL),
    (ov.max_ids, ov.MAX_IDS_SQL),
    (ov.parameterized_table_query, ov.PARAMETERIZED_DEFAULT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(sql, root))


DATASETS = [
    (1, "a", "ops", 500.0, 10, "2024-01-01"), (2, "b", "ops", 100.0, 10, "2024-01-02"),
    (3, "c", "lab", 1000.0, 10, "2024-01-03"), (4, "d", "lab", 1000.5, 99999, "2024-01-04"),
    (5, "e", "lab", 2000.0, 100000, "2024-01-05"), (6, "", None, None, 7, "2024-01-06"),
    (7, "g", "ops", 5.0, None, "2024-01-07"),
]
DS_SCHEMA = "id bigint, dataset_name string, source string, size_mb double, rows bigint, upload_date string"


def test_size_classes_and_archive_boundaries(spark):
    d = spark.createDataFrame(DATASETS, DS_SCHEMA)
    got = {r.id: (r.size_category, r.archive_candidate, r.dataset_name) for r in ds.governance_flags(d).collect()}
    assert got[1][:2] == ("Medium", False) and got[2][:2] == ("Medium", False)
    assert got[3][:2] == ("Large", False) and got[4][:2] == ("Large", True)
    assert got[5][:2] == ("Large", False) and got[6] == ("Small", False, None)
    assert {r.size_category: r.datasets for r in ds.size_classes(d).collect()} == \
        {"Small": 2, "Medium": 2, "Large": 3}
    assert {r.source: r.datasets for r in ds.entries_per_source(d).collect()} == \
        {"ops": 3, "lab": 3, None: 1}


def test_registration_refusals(spark):
    # Made-up accounts and sign-up requests; the hashes are placeholders.
    accounts = spark.createDataFrame([(5, "ann", "h", "Admin"), (9, "Bob", "h", "Guest")],
                                     "id bigint, username string, password_hash string, role string")
    requests = spark.createDataFrame(
        [(1, "bob", "h1", "Admin", None), (2, "Bob", "h2", "Admin", None), (3, None, "h3", "x", None),
         (4, "bob", "h4", "x", None), (5, "ann ", "h5", "x", None)],
        "request_id bigint, username string, password_hash string, role string, requested_at timestamp_ntz")
    table, refused = ac.register(accounts, requests)
    assert sorted((r.id, r.username) for r in table.collect()) == \
        [(5, "ann"), (9, "Bob"), (10, "bob"), (11, "ann ")]
    assert sorted((r.request_id, r.reason) for r in refused.collect()) == \
        [(2, "username_exists"), (3, "null_username"), (4, "duplicate_username")]


def test_overview_matches_its_parts(spark, sf_small):
    from opsledger.plans import incidents as inc
    from opsledger.plans import tickets as tk
    row = ov.operations_overview(spark, sf_small).first()
    k = inc.incident_kpis(spark, sf_small).first()
    s = tk.sla_compliance(spark, sf_small).first()
    p = tk.resolution_percentiles(spark, sf_small).first()
    assert (row.total_incidents, row.critical_incidents, row.open_incidents) == \
        (k.total_incidents, k.critical_incidents, k.open_incidents)
    assert row.sla_compliance == s.compliance and row.p50_days == p.p50_days
    assert row.archive_candidates == ds.archive_candidates(spark, sf_small).count()
