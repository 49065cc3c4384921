"""Random selections and approximate reports, checked by their error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from skewlog.plans import log_reports as jobs
from skewlog.schema import LOG_COLUMNS
from skewlog.sources.tables import read_table


def test_filter_random_keeps_about_p_and_only_input_rows(spark, sf001):
    log = read_table(spark, sf001, "access_log")
    n = log.count()
    kept = jobs.filter_random(spark, sf001, 0.1, 42)
    assert abs(kept.count() - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
    assert kept.exceptAll(log).count() == 0
    assert sorted(kept.collect(), key=repr) == sorted(jobs.filter_random(spark, sf001, 0.1, 42).collect(), key=repr)


def test_sample_access_log_is_exact_size_without_replacement(spark, odd):
    log = read_table(spark, odd, "access_log")
    sample = jobs.sample_access_log(spark, odd, 1000, 42)
    assert sample.count() == min(1000, log.count())
    assert sample.exceptAll(log).count() == 0
    other = jobs.sample_access_log(spark, odd, 1000, 7)
    assert sorted(sample.collect(), key=repr) != sorted(other.collect(), key=repr)


def test_approx_top_domains_within_bounds(spark, sf001):
    log = read_table(spark, sf001, "access_log").where(F.col("domain").isNotNull())
    total = log.count()
    exact = {r.domain: r.n for r in log.groupBy("domain").agg(F.count(F.lit(1)).alias("n")).collect()}
    top = jobs.approx_top_domains(spark, sf001, 20).orderBy("rank").collect()
    assert len(top) == 20 and [r.rank for r in top] == list(range(1, 21))
    for r in top:
        assert abs(r.estimate - exact[r.domain]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[19]
    listed = {r.domain for r in top}
    assert all(d in listed for d, n in exact.items() if n > kth + 0.002 * total)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {(r.config_id, r.dimension): r.n_distinct for r in jobs.count_distinct_by_dimension(spark, sf001).collect()}
    approx = {(r.config_id, r.dimension): r.estimate for r in jobs.approx_distinct_by_dimension(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert approx[key] == n if n <= 100 else abs(approx[key] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, sf001):
    values = sorted(r.ts_ms for r in read_table(spark, sf001, "access_log").where("ts_ms is not null").collect())
    n = len(values)
    for r in jobs.approx_ts_quantiles(spark, sf001).collect():
        lo = values.index(r.value)
        hi = lo + values.count(r.value)
        target = r.p * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_fit_recovers_shape(spark, sf001):
    fitted = {(r.config_id, r.name): r.value for r in jobs.fit_workload_from_log(spark, sf001).collect()}
    configs = {c for c, _ in fitted}
    for c in configs:
        share = float(fitted[(c, "domain.factor")])
        assert 0 < share <= 1
        points = [int(p) for p in fitted[(c, "discontinuity.point")].split(",")]
        assert points == sorted(points)
        assert abs(sum(float(w) for w in fitted[(c, "distribution")].split(",")) - 1) < 0.01


def test_sampled_rows_keep_columns(spark, sf001):
    assert jobs.sample_access_log(spark, sf001, 10, 1).columns == LOG_COLUMNS
