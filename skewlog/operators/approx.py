"""Approximate profiles with bounded memory: distinct counts, heavy hitters, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlog.operators.profile import dimension_values

def approx_distinct_by_dimension(log: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Estimated distinct values per (config_id, dimension) and per dimension overall.

    One pass with theta sketches of ``2 ** lg_entries`` entries: memory per group is
    fixed, smaller counts are exact and larger ones have a standard error below 1%.
    A group with only null values counts 0.
    """
    values = dimension_values(log, with_nulls=True)
    hashed = F.when(F.col("value").isNotNull(), F.xxhash64("value"))
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(hashed, lg_entries))
    groups = [["config_id", "dimension"], ["dimension"]]
    return values.groupingSets(groups, "config_id", "dimension").agg(F.coalesce(estimate, F.lit(0)).cast("long").alias("estimate"))


def approx_top_values(values: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """Most frequent values of a ``value`` column: ``rank, value, estimate``.

    One pass with a sketch of ``tracked`` counters; estimates are off by less than
    a thousandth of the non-null values.
    """
    top = values.where("value is not null").agg(F.expr(f"approx_top_k(value, {int(k)}, {int(tracked)})").alias("top"))
    ordered = F.array_sort(F.transform("top", lambda t: F.struct((-t["count"]).alias("less"), t["item"].alias("value"))))
    ranked = top.select(F.posexplode(ordered).alias("at", "entry"))
    return ranked.select((F.col("at") + 1).alias("rank"), "entry.value", (-F.col("entry.less")).alias("estimate"))


def approx_ts_quantiles(log: DataFrame, probabilities: list[float], accuracy: int = 100_000) -> DataFrame:
    """``p, value``: approximate quantiles of non-null ``ts_ms``; values are actual inputs.

    Rank error is at most n/accuracy.
    """
    arr = log.where(F.col("ts_ms").isNotNull()).agg(
        F.percentile_approx("ts_ms", F.array(*[F.lit(float(p)) for p in probabilities]), accuracy).alias("q")
    )
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return arr.select(F.inline(F.arrays_zip(ps.alias("p"), F.col("q").alias("value")))).select(
        F.col("p").cast("double"), F.col("value").cast("long")
    )
