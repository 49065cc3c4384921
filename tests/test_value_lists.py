"""Value-list and location-line jobs, checked against DuckDB SQL."""

from __future__ import annotations

import pytest

from skewlog.plans import value_lists as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.scan_value_list, jobs.SCAN_VALUE_LIST_SQL),
    (jobs.scan_ip_locations, jobs.SCAN_IP_LOCATIONS_SQL),
    (jobs.encode_ip_columns, jobs.ENCODE_IP_COLUMNS_SQL),
    (jobs.sample_fixed_size, jobs.SAMPLE_FIXED_SIZE_SQL),
    (jobs.build_tier_pools, jobs.BUILD_TIER_POOLS_SQL),
    (jobs.gen_hot_cold_column, jobs.GEN_HOT_COLD_COLUMN_SQL),
    (jobs.derive_tiers_by_count, jobs.DERIVE_TIERS_BY_COUNT_SQL),
    (jobs.take_ordered, jobs.TAKE_ORDERED_SQL),
    (jobs.union_tiers, jobs.UNION_TIERS_SQL),
    (jobs.subtract_values, jobs.SUBTRACT_VALUES_SQL),
    (jobs.join_by_position, jobs.JOIN_BY_POSITION_SQL),
    (jobs.number_rows, jobs.NUMBER_ROWS_SQL),
    (jobs.validate_ip_location_lines, jobs.VALIDATE_IP_LOCATION_LINES_SQL),
    (jobs.ip_location_conflicts, jobs.IP_LOCATION_CONFLICTS_SQL),
    (jobs.find_tier_overlap, jobs.FIND_TIER_OVERLAP_SQL),
    (jobs.audit_value_lists, jobs.AUDIT_VALUE_LISTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, job, sql):
    table_dir = request.getfixturevalue(folder)
    assert_same(job(spark, table_dir), table_dir, sql)
