"""Tests that each job with an equivalent SQL statement returns the same rows as that statement in DuckDB."""

from __future__ import annotations

import pytest

from switchyard.cli import discover_jobs
from switchyard.plans.equivalent_sql import load_equivalent_sql
from tests.compare import assert_matches_sql, get_physical_plan, watching_writes

JOBS = [job for job in discover_jobs().values() if load_equivalent_sql(job)]


def assert_scales(frame) -> None:
    plan = get_physical_plan(frame)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan


@pytest.fixture(scope="module")
def checked(spark, run_checks):
    def check_job(job, folder):
        result = job(spark, folder)
        assert_scales(result)
        assert_matches_sql(result, folder, load_equivalent_sql(job))

    with watching_writes(assert_scales):
        return run_checks(check_job, JOBS)


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql_and_has_scalable_plan(checked, job):
    checked[job].result()
