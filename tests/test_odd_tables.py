"""The odd copy of the tables: NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from storeline import jobs
from storeline.plans.reference_sql import AUDIT_ROW_COUNTS_SQL
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_null_primary_key_fails_silver_with_the_rule_name(spark, odd):
    with pytest.raises(Exception, match="customer_id_no_nulo"):
        jobs.silver_customers(spark, odd).collect()


def test_row_counts_match_reference(spark, odd):
    assert_same_rows(jobs.audit_row_counts(spark, odd), odd, AUDIT_ROW_COUNTS_SQL)


def test_null_keys_form_one_duplicate_group(spark, odd):
    rows = jobs.audit_duplicate_keys(spark, odd).where("key_id IS NULL").collect()
    assert {r.entity for r in rows} >= {"customers", "orders"}
    assert all(r.copies > 1 for r in rows)


def test_landed_level_jobs_run(spark, odd):
    for job in (jobs.unparseable_values, jobs.infer_types, jobs.schema_drift_check,
                jobs.rejected_corrections, jobs.audit_overwritten_files):
        assert job(spark, odd).count() >= 0
