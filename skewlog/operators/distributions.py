"""Describe a log's distributions: when its requests came, and how skewed its values are."""

from __future__ import annotations

from math import lgamma, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DIMENSIONS = ("src_ip", "dst_ip", "domain", "url")
# Ranks whose shares are summed one by one; the rest follow from an integral.
HEAD = 10_000


def best_cuts(counts: np.ndarray, hours: np.ndarray) -> list[int]:
    """First places of the segments that describe a series of rates best.

    Place ``i`` holds ``counts[i]`` rows in ``hours[i]`` hours.  A segment's value is its
    log-likelihood at a constant rate, and each segment costs ``ln`` of all rows.  The
    best division of every rest is found from the end, so that of equally good ones the
    one with fewer segments, and then with the earlier cut, is kept.
    """
    n, h = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(hours))
    total, size = n[-1], len(counts)
    best, many, following = np.zeros(size + 1), np.zeros(size + 1, int), np.full(size + 1, size)
    for i in reversed(range(size)):
        rows, length = n[i + 1 :] - n[i], h[i + 1 :] - h[i]
        fit = np.where(rows > 0, rows * np.log(np.maximum(rows, 1) / (total * length)), 0.0)
        value = fit - log(total) + best[i + 1 :]
        good = np.flatnonzero(value >= value.max() - 1e-9 * max(1.0, abs(value.max())))
        pick = good[np.argmin(many[i + 1 + good])]
        best[i], many[i], following[i] = value[pick], many[i + 1 + pick] + 1, i + 1 + pick
    cuts = [0]
    while following[cuts[-1]] < size:
        cuts.append(int(following[cuts[-1]]))
    return cuts


def segment_hours(hours: pd.DataFrame) -> pd.DataFrame:
    """The time segments of one configuration, from its ``hour`` and ``n`` of every hour with rows.

    Cuts only pay where the rate changes, so hours of equal rate in a row are one place;
    that keeps long silences, as after a wrong clock, from costing anything.
    """
    hours = hours.sort_values("hour")
    hour, n = hours["hour"].to_numpy(), hours["n"].to_numpy()
    starts, rates, lengths = [], [], []
    for at, rows in zip(hour.tolist(), n.tolist()):
        if starts and at > starts[-1] + lengths[-1]:
            starts, rates, lengths = starts + [starts[-1] + lengths[-1]], rates + [0], lengths + [at - starts[-1] - lengths[-1]]
        if starts and rates[-1] == rows:
            lengths[-1] += 1
        else:
            starts, rates, lengths = starts + [at], rates + [rows], lengths + [1]
    counts = np.array(rates) * np.array(lengths)
    cuts = best_cuts(counts, np.array(lengths, float))
    bounds = [starts[c] for c in cuts] + [starts[-1] + lengths[-1]]
    rows = np.add.reduceat(counts, cuts)
    return pd.DataFrame({
        "config_id": hours["config_id"].iloc[0], "segment": range(len(cuts)),
        "start_ms": np.array(bounds[:-1]) * HOUR_MS, "end_ms": np.array(bounds[1:]) * HOUR_MS, "n": rows, "weight": rows / rows.sum(),
    })


def fit_time_segments(log: DataFrame) -> DataFrame:
    """Per configuration, the segments of full hours that best describe when requests came.

    ``config_id, segment, start_ms, end_ms, n, weight``.  Segments adjoin, from the first
    hour with rows to the last.  More segments must earn their place: the likelihood is
    penalised as in the Bayesian information criterion.  Unset times are left out.
    """
    hour = F.floor(F.col("ts_ms") / HOUR_MS)
    hours = log.where("ts_ms != 0").groupBy("config_id", hour.alias("hour")).agg(F.count("*").alias("n"))
    schema = "config_id int, segment int, start_ms long, end_ms long, n long, weight double"
    return hours.groupBy("config_id").applyInPandas(segment_hours, schema)


def _rank_sums(s: float, distinct: int) -> tuple[float, float]:
    """Sums of ``r**-s`` and ``r**-s * ln r`` over the ranks 1..distinct.

    Beyond ``HEAD`` the Euler-Maclaurin formula replaces the terms.
    """
    ranks = np.arange(1, min(HEAD, distinct) + 1, dtype=float)
    powers = ranks**-s
    plain, logs = powers.sum(), (powers * np.log(ranks)).sum()
    if distinct > HEAD:
        a, b, t = float(HEAD), float(distinct), 1 - s
        power = lambda x: x**-s
        if abs(t) < 1e-7:
            area, log_area = log(b / a), (log(b) ** 2 - log(a) ** 2) / 2
        else:
            area = (b**t - a**t) / t
            log_area = (b**t * log(b) - a**t * log(a)) / t - area / t
        slope = lambda x: -s * x ** (-s - 1)
        log_slope = lambda x: x ** (-s - 1) * (1 - s * log(x))
        plain += area + (power(b) - power(a)) / 2 + (slope(b) - slope(a)) / 12
        logs += log_area + (power(b) * log(b) - power(a) * log(a)) / 2 + (log_slope(b) - log_slope(a)) / 12
    return plain, logs


def zipf_exponent(frequencies: np.ndarray, values: np.ndarray) -> float | None:
    """The exponent under which value counts are likeliest; ``values[i]`` values occur ``frequencies[i]`` times each.

    The likelihood is greatest where the ranks' mean logarithm under the law equals that
    of the data, and the first falls as the exponent grows.
    """
    order = np.argsort(-frequencies)
    frequencies, values = frequencies[order], values[order]
    distinct = int(values.sum())
    if distinct < 2:
        return None
    upto = np.cumsum(values)
    logs = [lgamma(u + 1) - lgamma(u - v + 1) for u, v in zip(upto.tolist(), values.tolist())]
    mean = float((frequencies * np.array(logs)).sum() / (frequencies * values).sum())
    expected = lambda s: (lambda sums: sums[1] / sums[0])(_rank_sums(s, distinct))
    if len(values) == 1 or mean >= expected(0.0):
        return 0.0
    low, high = 0.0, 1.0
    while expected(high) > mean and high < 1000:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if expected(middle) > mean else (low, middle)
    return round((low + high) / 2, 4)


def measure_skew(log: DataFrame) -> DataFrame:
    """Per configuration and dimension, the exponent of the Zipf law that fits its value counts best.

    ``config_id, dimension, n_rows, n_distinct, exponent``; the exponent is null with fewer
    than two values.  Values are counted, and then how many values share each count: that
    table stays small however many values there are, as large counts are few.
    """
    each = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in DIMENSIONS]))
    counts = log.select("config_id", each).groupBy("config_id", "dimension", "value").agg(F.count("*").alias("n"))
    known = F.col("value").isNotNull()
    shared = counts.groupBy("config_id", "dimension", F.when(known, F.col("n")).otherwise(0).alias("n")).agg(F.count(F.when(known, 1)).alias("values"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        used = group[group["n"] > 0]
        n, values = used["n"].to_numpy(float), used["values"].to_numpy(float)
        key = group[["config_id", "dimension"]].iloc[:1]
        return key.assign(n_rows=int((n * values).sum()), n_distinct=int(values.sum()), exponent=zipf_exponent(n, values))

    schema = "config_id int, dimension string, n_rows long, n_distinct long, exponent double"
    return shared.groupBy("config_id", "dimension").applyInPandas(fit, schema)
