"""Rows are de-duplicated, cleaned and balanced without moving the whole log."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skewlog.operators import log_cleaning, profile, repeats, traffic
from skewlog.operators.list_cleaning import clean_domain
from skewlog.schema import LOG_COLUMNS, LOG_DEFAULTS, LOG_SCHEMA
from skewlog.sources.tables import read_table
from skewlog.sources.value_lists import encode_locations


@pytest.fixture()
def no_auto_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("limit", [0, 100])
def test_copies_are_counted_with_and_without_broadcast(spark, limit):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "a"), (None, None), (2, ""), (2, None)]
    counted = repeats.count_copies(spark.createDataFrame(rows, "x long, y string"), limit).collect()
    assert {(r.x, r.y): r.copies for r in counted} == {row: rows.count(row) for row in rows}
    assert len(counted) == len(set(rows))


def test_rows_without_a_copy_stay_where_they_are(spark, odd):
    assert "LeftAnti" in _plan(profile.dedup_access_log(read_table(spark, odd, "access_log")))


def test_cleaning_does_not_gather_the_rows_of_an_address(spark, odd, no_auto_broadcast):
    locations = encode_locations(read_table(spark, odd, "iplbs_lines"))
    cleaned = log_cleaning.clean_access_log(read_table(spark, odd, "access_log"), locations)
    assert "hashpartitioning(src_ip" not in _plan(cleaned)


def test_cleaning_keeps_no_copy_of_the_log(spark, odd):
    locations = encode_locations(read_table(spark, odd, "iplbs_lines"))
    cleaned = log_cleaning.clean_access_log(read_table(spark, odd, "access_log"), locations)
    read = {Path(f).parent.name.split("-")[0] for f in cleaned.inputFiles() if "access_log.parquet" not in f}
    assert read <= {"missing_places", "repeated_hashes"}


@pytest.mark.parametrize("limit", [0, 100])
def test_rows_that_become_equal_by_cleaning_are_one(spark, limit):
    changes = [
        {"ts_ms": 0, "src_ip": 1, "domain": "A.example "},
        {"ts_ms": None, "src_ip": 1, "domain": "a.example", "src_province": "P", "src_city": "C"},
        {"ts_ms": None, "src_ip": 1, "domain": "a.example", "src_province": "Q", "src_city": "C"},
        {"ts_ms": 5, "src_ip": 2, "domain": None, "src_province": None, "src_city": "D"},
        {"ts_ms": 5, "src_ip": -1, "domain": "", "src_province": None, "src_city": None},
        {"ts_ms": 5, "src_ip": None, "domain": "", "src_province": None, "src_city": None},
    ]
    log = spark.createDataFrame([tuple((LOG_DEFAULTS | c)[n] for n in LOG_COLUMNS) for c in changes * 2], LOG_SCHEMA)
    locations = spark.createDataFrame([(1, "P", "C"), (1, "P", "C"), (1, "A", "B"), (3, "X", "Y")], "ip_num long, province string, city string")
    cleaned = log_cleaning.clean_access_log(log, locations, limit).select("ts_ms", "src_ip", "domain", "src_province", "src_city", "day")
    assert sorted(map(tuple, cleaned.collect()), key=str) == sorted(
        [
            (None, 1, "a.example", "P", "C", None),
            (None, 1, "a.example", "Q", "C", None),
            (5, 2, None, None, "D", "1970-01-01"),
            (5, None, "", None, None, "1970-01-01"),
        ],
        key=str,
    )


def test_clean_names_are_left_alone_and_others_rewritten(spark):
    names = ["a.example", "A.exAmple", " a b ", "a\tb", "\ra\n", "É.example", "", " ", None]
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    rows = rows.unionAll(rows.select(F.unhex(F.lit("61C328")).cast("string")).limit(1))  # broken UTF-8, made up for this test
    found = [r[0] for r in rows.select(F.hex(clean_domain(F.col("name")))).collect()]
    expected = ["a.example", "a.example", "a b", "a", "a", "É.example", "", "", None, "a\ufffd("]
    assert found == [e if e is None else e.encode().hex().upper() for e in expected]


def test_balancing_sends_counts_to_the_rows(spark, odd, no_auto_broadcast):
    balanced = traffic.balance_by_domain(read_table(spark, odd, "access_log"), 2, 42, ["ts_ms"])
    assert "SortMergeJoin" not in _plan(balanced)
