"""Visits, traffic between provinces, balanced logs, and settings of unknown names."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from skewlog.operators import approx, traffic
from skewlog.plans import log_reports as jobs
from skewlog.sources.tables import read_table, read_with_occurrence
from tests.oracle import assert_same

MINUTES = 60_000


def test_visits_end_after_thirty_minutes(spark):
    end = 2**63 - 1
    rows = [(1, 5, "a"), (1, 5 + 30 * MINUTES, None), (1, 6 + 60 * MINUTES, ""), (1, end, "a"), (1, -end, "a"), (1, -1, "b")]
    rows += [(2, 7, None), (2, 7, None), (2, 0, "x"), (2, None, "x"), (-1, 7, "x"), (None, 7, "x")]
    got = traffic.sessionize(spark.createDataFrame(rows, "src_ip long, ts_ms long, domain string"))
    assert sorted(map(tuple, got.collect())) == [
        (1, -end, -end, 1, 1),
        (1, -1, 5 + 30 * MINUTES, 3, 2),
        (1, 6 + 60 * MINUTES, 6 + 60 * MINUTES, 1, 1),
        (1, end, end, 1, 1),
        (2, 7, 7, 2, 0),
    ]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_visits_match_duckdb_sql(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    assert_same(jobs.sessionize_access_log(spark, table_dir), table_dir, jobs.SESSIONIZE_ACCESS_LOG_SQL)


def test_provinces_of_destinations(spark):
    log = spark.createDataFrame([("A", 1), ("A", 1), ("", 2), (None, 3), (None, -1)], "src_province string, dst_ip long")
    places = [(1, "Y"), (1, "X"), (2, "B"), (2, "C"), (2, "C"), (3, ""), (-1, "Z")]
    got = traffic.count_between_provinces(log, spark.createDataFrame(places, "ip_num long, province string"))
    assert sorted(map(tuple, got.collect()), key=repr) == [("", "C", 1), ("A", "X", 2), (None, None, 2)]


def test_every_log_row_counts_once_between_provinces(spark, odd):
    total = jobs.count_traffic_between_provinces(spark, odd).agg({"n": "sum"}).first()[0]
    assert total == read_table(spark, odd, "access_log").count()


def test_balanced_log_keeps_about_k_rows_of_each_domain(spark, sf001):
    full = Counter(r.domain for r in read_table(spark, sf001, "access_log").select("domain").collect())
    balanced = jobs.balance_log_by_domain(spark, sf001, k=100).select("domain", "weight").collect()
    kept = Counter(r.domain for r in balanced)
    for domain, n in full.items():
        if n <= 100:
            assert kept[domain] == n
        else:
            assert abs(kept[domain] - 100) <= 5 * math.sqrt(100 * (1 - 100 / n)) + 1
    assert all(r.weight == max(1, full[r.domain] / 100) for r in balanced)


def test_occurrence_keys_differ_between_partition_folders(spark, scratch):
    spark.range(40).selectExpr("id", "id % 4 as part").repartition(1).write.partitionBy("part").parquet(f"{scratch}/t.parquet")
    assert read_with_occurrence(spark, scratch, "t").select("_file", "_row").distinct().count() == 40


def test_group_without_values_has_an_estimate_of_zero(spark):
    log = spark.createDataFrame([(1, 5, 6, None, ""), (2, 5, 7, None, "u")], "config_id int, src_ip long, dst_ip long, domain string, url string")
    got = {(r.config_id, r.dimension): r.estimate for r in approx.approx_distinct_by_dimension(log).collect()}
    assert len(got) == 12
    assert (got[1, "domain"], got[None, "domain"], got[1, "url"], got[None, "url"], got[None, "src_ip"]) == (0, 0, 1, 2, 1)
