"""Streaming jobs end where the batch jobs do, and restarts neither drop nor double count."""

from __future__ import annotations

import os
import shutil

from skewlog.plans import log_reports
from skewlog.streaming import jobs


def _same(a, b):
    assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)


def _split_copy(spark, src_dir, dest, parts=3):
    """A table folder whose access_log is several files, read oldest first."""
    os.makedirs(dest, exist_ok=True)
    log = spark.read.parquet(os.path.join(src_dir, "access_log.parquet"))
    log.repartition(parts).write.mode("overwrite").parquet(os.path.join(dest, "access_log.parquet"))
    for name in ("host_lines", "ip_sections", "raw_log_lines", "workload_settings", "iplbs_lines"):
        shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dest, f"{name}.parquet"))
    return dest


def test_stream_dedup_writes_each_row_once(spark, odd, scratch):
    folder = _split_copy(spark, odd, os.path.join(scratch, "tables"))
    rows = jobs.stream_dedup_log(spark, folder, os.path.join(scratch, "dedup"))
    batch = log_reports.dedup_access_log(spark, folder).drop("copies")
    _same(rows, batch)


def test_restart_from_checkpoint_does_not_double_count(spark, sf001, scratch):
    out = os.path.join(scratch, "hours")
    first = jobs.stream_count_by_hour(spark, sf001, out)
    again = jobs.stream_count_by_hour(spark, sf001, out)
    _same(first, again)
    _same(again, log_reports.count_by_hour(spark, sf001))


def test_stream_dedup_matches_duckdb_sql(spark, odd, scratch):
    from tests.oracle import assert_same

    assert_same(jobs.stream_dedup_log(spark, odd, scratch), odd, jobs.DISTINCT_LOG_ROWS_SQL)


def test_small_files_share_a_batch(spark, sf001, scratch):
    folder = _split_copy(spark, sf001, os.path.join(scratch, "tables"), parts=20)
    out = os.path.join(scratch, "hours")
    jobs.stream_count_by_hour(spark, folder, out)
    assert [n for n in os.listdir(os.path.join(out, "partials")) if n.startswith("batch=")] == ["batch=0"]


def test_partial_tags_do_not_grow_with_ranges(spark, sf001, scratch):
    jobs.stream_tag_by_ip_range(spark, sf001, scratch)
    partials = spark.read.parquet(os.path.join(scratch, "partials", "batch=0"))
    assert partials.count() == partials.select("ip").distinct().count()
