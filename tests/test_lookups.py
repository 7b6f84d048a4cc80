"""Lookups of a few keys: their rows, and how much of the table they read."""

import pytest
from pyspark.sql import functions as F

from opsledger.plans import case_files
from opsledger.session import new_run_folder
from opsledger.sources.lookups import MAX_KEYS, find_rows, store_for_lookups
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_lines_of_most_edited_incidents(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(case_files.most_edited_incident_lines(spark, root), duck(case_files.MOST_EDITED_LINES_SQL, root))


def _rows_scanned(found):
    """Rows that the scan handed on, after skipping groups of rows and before the filter."""
    leaf = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    return leaf.metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def even_ids(spark):
    folder = f"{new_run_folder(spark, 'lookups')}/table"
    rows = spark.range(0, 2_000_000, 2).select("id", F.sha2(F.col("id").cast("string"), 256).alias("name"))
    store_for_lookups(rows.unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) AS id, 'none' AS name")), folder, "id",
                      row_group_bytes=1 << 20)
    return folder


def test_few_keys_skip_most_rows(spark, even_ids):
    found = find_rows(spark, even_ids, "id", [10, 1_000_000, None])
    assert sorted(r.id for r in found.collect()) == [10, 1_000_000]
    assert _rows_scanned(found) < 100_000  # of a million


def test_missing_keys_within_the_range_read_next_to_nothing(spark, even_ids):
    found = find_rows(spark, even_ids, "id", range(100_001, 2_000_000, 100_000))
    assert found.collect() == []
    assert _rows_scanned(found) < 50_000


def test_no_keys_and_too_many(spark, even_ids):
    assert find_rows(spark, even_ids, "id", [None]).count() == 0
    with pytest.raises(ValueError):
        find_rows(spark, even_ids, "id", range(MAX_KEYS + 1))


def test_large_tables_are_sorted_in_as_many_files_as_asked(spark):
    folder = f"{new_run_folder(spark, 'lookups')}/table"
    store_for_lookups(spark.range(1000).select("id"), folder, "id", files=5)
    ranges = spark.read.parquet(folder).groupBy(F.input_file_name()).agg(F.min("id").alias("a"), F.max("id").alias("b"))
    found = sorted((r.a, r.b) for r in ranges.collect())
    assert len(found) == 5 and all(one[1] < other[0] for one, other in zip(found, found[1:]))
