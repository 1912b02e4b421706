"""Every batch job with reference SQL returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from storeline import jobs
from storeline.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, REFERENCE_SQL[name])
