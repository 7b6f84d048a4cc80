"""Change batches, audit trail, CSV round trip and changed-file detection."""

import pytest

from opsledger.plans import maintenance as mt
from tests.conftest import assert_same_rows, duck

CASES = [
    (mt.incident_change_batch, mt.INCIDENT_BATCH_SQL),
    (mt.ticket_change_batch, mt.TICKET_BATCH_SQL),
    (mt.dataset_change_batch, mt.DATASET_BATCH_SQL),
    (mt.change_audit_trail, mt.AUDIT_TRAIL_SQL),
    (mt.changed_snapshot_files, mt.CHANGED_FILES_SQL),
    (mt.incident_csv_export, mt.CSV_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(sql, root))


CHANGE_SCHEMA = ("change_id bigint, domain string, action string, record_id bigint, "
                 "new_value string, requested_at timestamp_ntz")
TICKET_SCHEMA = "id bigint, staff string, status string, category string, opened_date string, closed_date string"


def test_status_batch_in_request_order(spark):
    table = spark.createDataFrame([(1, "a", "Open", "c", None, None), (2, "b", "Open", "c", None, None)],
                                  TICKET_SCHEMA)
    changes = spark.createDataFrame(
        [(1, "ticket", "set_status", 1, "Resolved", None), (2, "ticket", "set_status", 1, None, None),
         (3, "ticket", "delete", 2, None, None), (4, "ticket", "set_status", 2, "Open", None),
         (5, "ticket", "set_status", 9, "Open", None), (6, "ticket", "set_size", 1, "5", None)],
        CHANGE_SCHEMA)
    result, void = mt.status_batch(table, changes)
    assert [(r.id, r.status) for r in result.collect()] == [(1, None)]
    assert sorted(r.change_id for r in void.collect()) == [4, 5]


def test_audit_carries_status_across_blocks(spark):
    from opsledger.operators.changes import audit_status_changes
    statuses = spark.createDataFrame([("ticket", 1, "Open")], "domain string, record_id bigint, status string")
    changes = spark.createDataFrame(
        [(1, "ticket", "set_status", 1, "A", None), (5, "ticket", "set_status", 1, None, None),
         (9, "ticket", "set_status", 1, "C", None), (10, "ticket", "delete", 1, None, None),
         (12, "ticket", "set_status", 1, "D", None), (13, "ticket", "set_status", 2, "E", None)],
        CHANGE_SCHEMA)
    for block in (1, 2, 4, 1 << 16):
        got = sorted(tuple(r) for r in audit_status_changes(statuses, changes, block).collect())
        assert got == [(1, "ticket", 1, "set_status", True, "Open", "A"),
                       (5, "ticket", 1, "set_status", True, "A", None),
                       (9, "ticket", 1, "set_status", True, None, "C"),
                       (10, "ticket", 1, "delete", True, "C", None),
                       (12, "ticket", 1, "set_status", False, None, None),
                       (13, "ticket", 2, "set_status", False, None, None)], block
