"""Reports over the typed access log, checked against DuckDB SQL."""

from __future__ import annotations

import pytest

from skewlog.plans import log_reports as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.count_by_value, jobs.COUNT_BY_VALUE_SQL),
    (jobs.count_by_ip, jobs.COUNT_BY_IP_SQL),
    (jobs.count_by_hour, jobs.COUNT_BY_HOUR_SQL),
    (jobs.profile_log, jobs.PROFILE_LOG_SQL),
    (jobs.profile_log_by_config, jobs.PROFILE_LOG_BY_CONFIG_SQL),
    (jobs.sort_report, jobs.SORT_REPORT_SQL),
    (jobs.project_log_fields, jobs.PROJECT_LOG_FIELDS_SQL),
    (jobs.project_log_record, jobs.PROJECT_LOG_RECORD_SQL),
    (jobs.add_calendar_columns, jobs.ADD_CALENDAR_COLUMNS_SQL),
    (jobs.decode_ip_columns, jobs.DECODE_IP_COLUMNS_SQL),
    (jobs.audit_calendar_columns, jobs.AUDIT_CALENDAR_COLUMNS_SQL),
    (jobs.count_by_province_city, jobs.COUNT_BY_PROVINCE_CITY_SQL),
    (jobs.count_by_ip_pair, jobs.COUNT_BY_IP_PAIR_SQL),
    (jobs.top_domains_by_hour, jobs.TOP_DOMAINS_BY_HOUR_SQL),
    (jobs.count_distinct_by_dimension, jobs.COUNT_DISTINCT_BY_DIMENSION_SQL),
    (jobs.compare_profiles_by_config, jobs.COMPARE_PROFILES_BY_CONFIG_SQL),
    (jobs.derive_hot_tier_from_log, jobs.DERIVE_HOT_TIER_FROM_LOG_SQL),
    (jobs.hot_share_by_config, jobs.HOT_SHARE_BY_CONFIG_SQL),
    (jobs.write_log_partitioned_by_day, jobs.WRITE_LOG_PARTITIONED_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, job, sql):
    table_dir = request.getfixturevalue(folder)
    assert_same(job(spark, table_dir), table_dir, sql)


def test_dedup_matches_duckdb_sql(spark, sf001):
    assert_same(jobs.dedup_access_log(spark, sf001), sf001, jobs.DEDUP_ACCESS_LOG_SQL)


def test_sink_report_lines(spark, sf001):
    assert_same(jobs.sink_report(spark, sf001), sf001, jobs.SINK_REPORT_SQL)
