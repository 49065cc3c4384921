"""Address lookup, time segments, skew and weighted draws against brute force, on made-up rows."""

from __future__ import annotations

import ipaddress
import random
from itertools import combinations
from math import exp, log, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from skewlog.operators.distributions import HOUR_MS, fit_time_segments, measure_skew, zipf_exponent
from skewlog.operators.ip_lookup import build_ip_lookup
from skewlog.operators.sampling import draw_weighted
from skewlog.plans import log_reports

RANGES = "section_id long, start_ip long, end_ip long, length long, label string"


def lookup(spark, ranges):
    rows = [(i, s, e, e - s + 1, label) for i, (s, e, label) in enumerate(ranges)]
    return build_ip_lookup(spark.createDataFrame(rows, RANGES)).collect()


def test_blocks_give_the_most_specific_label(spark):
    draw = random.Random(7)
    ranges = [(0, 255, None), (10, 10, "one"), (10, 10, "two"), (16, 31, "a"), (32, 47, "a"), (16, 31, "b")]
    for _ in range(60):
        start = draw.randrange(400)
        ranges.append((start, start + draw.choice([0, 1, 7, 20, 90]), draw.choice(["a", "b", None, "c "])))
    blocks = lookup(spark, ranges)
    found = {}
    for block in blocks:
        network = ipaddress.ip_network(block["block"])
        assert (int(network[0]), int(network[-1])) == (block["start_ip"], block["end_ip"])
        for address in range(block["start_ip"], block["end_ip"] + 1):
            assert address not in found
            found[address] = block["label"]
    wanted = {}
    for address in range(600):
        holding = [(e - s, i, label) for i, (s, e, label) in enumerate(ranges) if s <= address <= e]
        if holding:
            wanted[address] = min(holding)[2]
    assert found == wanted
    for label in set(wanted.values()):
        fewest = ipaddress.collapse_addresses(ipaddress.ip_address(a) for a, x in wanted.items() if x == label)
        assert len(list(fewest)) == sum(b["label"] == label for b in blocks)


def test_whole_space_and_last_address(spark):
    last = (1 << 32) - 1
    assert [tuple(r) for r in lookup(spark, [(0, last, "all")])] == [("0.0.0.0/0", 0, last, "all")]
    blocks = lookup(spark, [(0, last, "all"), (last, last, "end")])
    assert len(blocks) == 33 and ("255.255.255.255/32", last, last, "end") in [tuple(b) for b in blocks]
    assert lookup(spark, []) == []


def best_division(counts):
    """The best time segments by trying every set of cuts."""
    total, hours = sum(counts), len(counts)

    def value(cuts):
        bounds = [0, *cuts, hours]
        parts = [(sum(counts[a:b]), b - a) for a, b in zip(bounds, bounds[1:])]
        return sum(n * log(n / (total * h)) for n, h in parts if n) - len(parts) * log(total)

    options = [c for k in range(hours) for c in combinations(range(1, hours), k)]
    top = max(map(value, options))
    return min((len(c), c) for c in options if value(c) > top - 1e-9)[1]


def test_time_segments_are_the_best_division(spark):
    draw, wanted, rows = random.Random(3), {}, []
    for config in range(25):
        counts = [0 if draw.random() < 0.2 else draw.choice([2, 3, 30, 31, 200]) for _ in range(draw.randrange(1, 10))]
        counts[0], counts[-1] = counts[0] or 5, counts[-1] or 5
        cuts = best_division(counts)
        wanted[config] = [(100 + a) * HOUR_MS for a in (0, *cuts)]
        rows += [(config, (100 + h) * HOUR_MS + i) for h, n in enumerate(counts) for i in range(n)]
    rows += [(0, 0), (0, None), (99, None)]
    found = {}
    for r in fit_time_segments(spark.createDataFrame(rows, "config_id int, ts_ms long")).orderBy("config_id", "segment").collect():
        found.setdefault(r["config_id"], []).append(r)
    assert {c: [r["start_ms"] for r in s] for c, s in found.items()} == wanted
    for segments in found.values():
        assert abs(sum(r["weight"] for r in segments) - 1) < 1e-9
        assert all(a["end_ms"] == b["start_ms"] for a, b in zip(segments, segments[1:]))


def test_a_wrong_clock_costs_no_time(spark):
    rows = [(1, 3_600_000 * h + i) for h in (1, 400_000, 400_001) for i in range(50)]
    assert fit_time_segments(spark.createDataFrame(rows, "config_id int, ts_ms long")).count() == 3


@pytest.mark.parametrize("s,distinct", [(0.5, 2000), (1.0, 50_000), (1.6, 30_000)])
def test_exponents_are_recovered(s, distinct):
    counts = np.arange(1, distinct + 1) ** -s * 1e12
    assert zipf_exponent(counts, np.ones(distinct)) == pytest.approx(s, abs=2e-4)


def test_exponent_is_the_likeliest(spark):
    counts = {"a": 50, "b": 20, "c": 20, "d": 5, "": 1, None: 7}
    rows = [(1, 5, None, v, v) for v, n in counts.items() for _ in range(n)]
    found = {r["dimension"]: r for r in measure_skew(spark.createDataFrame(rows, "config_id int, src_ip long, dst_ip long, domain string, url string")).collect()}
    assert tuple(found["src_ip"])[2:] == (103, 1, None) and tuple(found["dst_ip"])[2:] == (0, 0, None)
    assert tuple(found["domain"])[2:4] == (96, 5)

    def likelihood(s):
        norm = sum(r**-s for r in range(1, 6))
        return sum(c * log(r**-s / norm) for r, c in enumerate((50, 20, 20, 5, 1), 1))

    best = max((i / 1000 for i in range(5000)), key=likelihood)
    assert found["domain"]["exponent"] == pytest.approx(best, abs=1e-3)


def test_weighted_draws_follow_the_weights(spark):
    sizes = [1, 10, 100]
    rows = spark.range(6000).select(F.concat(F.lit("/u"), "id").alias("url"), F.get(F.array(*map(F.lit, sizes)), (F.col("id") % 3).cast("int")).alias("n"))
    drawn = draw_weighted(rows, 1500, 42, "url", "n").collect()
    assert len({r["url"] for r in drawn}) == 1500
    low, high = 0.0, 10.0
    for _ in range(80):
        t = (low + high) / 2
        low, high = (t, high) if sum(2000 * (1 - exp(-t * n)) for n in sizes) < 1500 else (low, t)
    for n in sizes:
        p = 1 - exp(-low * n)
        assert abs(sum(r["n"] == n for r in drawn) - 2000 * p) <= 6 * sqrt(2000 * p * (1 - p)) + 2
    assert sorted(draw_weighted(rows.repartition(3), 1500, 42, "url", "n").collect()) == sorted(drawn)
    assert draw_weighted(rows, 10_000, 1, "url", "n").count() == 6000


def test_clean_log_is_clean_and_stays_so(spark, odd):
    from skewlog.operators.log_cleaning import clean_access_log
    from skewlog.sources.tables import read_table
    from skewlog.sources.value_lists import encode_locations

    clean = log_reports.clean_access_log(spark, odd)
    assert clean.where("ts_ms = 0 or src_ip = -1 or dst_ip = -1 or domain like '% ' or domain rlike '[A-Z]'").count() == 0
    again = clean_access_log(clean, encode_locations(read_table(spark, odd, "iplbs_lines")))
    assert again.exceptAll(clean).count() == clean.exceptAll(again).count() == 0
