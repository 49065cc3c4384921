"""Profiles of logs with extreme times and columns without values."""

import pytest
from skewlog.operators.profile import audit_calendar_columns, count_by_hour, count_distinct_by_dimension


def test_extreme_times_are_counted(spark):
    log = spark.createDataFrame([(2**63 - 1,), (-(2**63),), (0,), (0,), (253_402_300_799_000,), (None,)], "ts_ms long")
    hours = {r["hour_bucket"]: r["n"] for r in count_by_hour(log).collect()}
    assert hours["1970-01-01 08"] == 2 and hours["+10000-01-01 07"] == 1
    assert len(hours) == 4 and sum(hours.values()) == 5


def test_dimension_without_values_counts_zero(spark):
    log = spark.createDataFrame([(7, 1, 2, "a", None)], "config_id int, src_ip long, dst_ip long, domain string, url string")
    counts = {(r["config_id"], r["dimension"]): r["n_distinct"] for r in count_distinct_by_dimension(log).collect()}
    assert counts[7, "url"] == counts[None, "url"] == 0 and counts[7, "domain"] == 1


def test_calendar_audit_makes_text_for_counts_only(spark):
    log = spark.createDataFrame([(0, "1970-01-01", "08")], "ts_ms long, day string, hour string")
    plan = audit_calendar_columns(log)._jdf.queryExecution().optimizedPlan().toString()
    assert "date_format" in plan and "date_format" not in plan.rpartition("Aggregate")[2]
