"""Workload settings: validation and resolution, against DuckDB SQL and known verdicts."""

from __future__ import annotations

import pytest

from skewlog.plans import settings_jobs as jobs
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_validate_matches_duckdb_sql(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    assert_same(jobs.validate_workload_settings(spark, table_dir), table_dir, jobs.VALIDATE_WORKLOAD_SETTINGS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_resolve_matches_duckdb_sql(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    assert_same(jobs.resolve_workload_settings(spark, table_dir), table_dir, jobs.RESOLVE_WORKLOAD_SETTINGS_SQL)


def test_known_verdicts(spark, sf001):
    got = {r.workload: list(r.errors) for r in jobs.validate_workload_settings(spark, sf001).collect()}
    assert got["bad_count"] == ["count", "destination_address_iplbs.factor", "url.factor"]
    assert got["bad_points"] == ["discontinuity.point"]
    assert got["zero_weights"] == ["distribution"]
    assert got["tiny"] == ["url.factor"]
    assert got["mixed"] == [] and got["empty"] == []
