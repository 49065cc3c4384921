"""Sampling, pool building and list operators over value lists.

Samples are drawn without replacement by ranking candidates on a hash of
``(seed, tag, line_id)`` and keeping the ``k`` smallest.  Ranking by
independent uniform keys makes every subset of size ``k`` equally likely, and
because the key is a pure function of the row the sample is identical at any
partitioning.  Repeated lines are separate candidates, since each has its own
``line_id``.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewlog.functions.draws import TWO_POW_52, hash52, uniform
from skewlog.operators.ordering import hash_bucket, number_in_order, range_bucket, take_smallest
from skewlog.sources.value_lists import eligible_lines, scan_value_list


def exact_fraction(value: str | float | Fraction) -> Fraction:
    """A share as an exact fraction of its decimal text (0.07 is 7/100)."""
    if isinstance(value, Fraction):
        return value
    return Fraction(str(value).strip())


@dataclass(frozen=True)
class TierPlan:
    """How N rows split between a hot and a cold pool for hot share f."""

    rows: int
    hot_rows: int
    k_hot: int
    k_cold: int

    @property
    def cold_rows(self) -> int:
        return self.rows - self.hot_rows


def plan_tiers(rows: int, share: str | float | Fraction) -> TierPlan:
    """Size the pools: q is the least positive integer with q*f whole, capped at N.

    ``k_hot = N div q`` and ``k_cold = N - k_hot``; ``floor(N*f)`` rows are hot.
    A tier that receives rows gets at least one pool entry.
    """
    f = exact_fraction(share)
    if rows < 0:
        raise ValueError("row count must be >= 0")
    if not 0 <= f <= 1:
        raise ValueError(f"hot share {f} is outside [0, 1]")
    if rows == 0:
        return TierPlan(0, 0, 0, 0)
    q = min(f.denominator, rows)
    k_hot = rows // q
    k_cold = rows - k_hot
    hot_rows = floor(rows * f)
    if hot_rows > 0:
        k_hot = max(k_hot, 1)
    if rows - hot_rows > 0:
        k_cold = max(k_cold, 1)
    return TierPlan(rows, hot_rows, k_hot, k_cold)


def sample_rows(candidates: DataFrame, k: int, seed: int, tag: str, key: str = "line_id") -> DataFrame:
    """``min(k, n)`` rows without replacement, with ``idx`` 0.. in draw order."""
    keyed = candidates.withColumn("_h", hash52(seed, tag, F.col(key)))
    picked = take_smallest(keyed, ["_h", key], k, [hash_bucket(F.col("_h"))], out="idx", base=0)
    return picked.drop("_h")


def sample_fixed_size(lines: DataFrame, list_name: str, k: int, seed: int, tag: str = "sample") -> DataFrame:
    """Uniform sample of ``k`` non-empty lines of a list: ``line_id, value``."""
    return sample_rows(eligible_lines(lines, list_name), k, seed, tag).select("line_id", "value")


def sample_pool(lines: DataFrame, list_name: str, k: int, seed: int, tag: str) -> DataFrame:
    """A pool of ``min(k, eligible)`` lines with ``idx`` 0..size-1 in draw order."""
    return sample_rows(eligible_lines(lines, list_name), k, seed, tag).select("idx", "line_id", "value")


def check_pools(pools: DataFrame, needed: dict[tuple, bool], key_cols: list[str]) -> dict[tuple, int]:
    """Pool sizes per key in one small aggregate; raise for an empty pool that receives rows."""
    sizes = {tuple(r[c] for c in key_cols): int(r["n"]) for r in pools.groupBy(*key_cols).count().withColumnRenamed("count", "n").collect()}
    for key, required in needed.items():
        if required and sizes.get(key, 0) == 0:
            raise ValueError(f"pool {key} receives rows but its list has no non-empty line")
    return sizes


def build_tier_pools(
    lines: DataFrame, rows: int, share, hot_list: str, cold_list: str, seed: int, tag: str = "pool"
) -> DataFrame:
    """Both pools of one dimension: ``tier, idx, line_id, value``."""
    plan = plan_tiers(rows, share)
    hot = sample_pool(lines, hot_list, plan.k_hot, seed, f"{tag}:hot")
    cold = sample_pool(lines, cold_list, plan.k_cold, seed, f"{tag}:cold")
    pools = hot.select(F.lit("hot").alias("tier"), "*").unionByName(cold.select(F.lit("cold").alias("tier"), "*"))
    check_pools(pools, {("hot",): plan.hot_rows > 0, ("cold",): plan.cold_rows > 0}, ["tier"])
    return pools


def derive_tiers_by_count(lines: DataFrame, base_list: str, k_hot: int, k_cold: int, seed: int) -> DataFrame:
    """Disjoint random hot and cold tiers of given sizes: ``tier, line_id, value``.

    One ranking of the base list's eligible lines: the first ``k_hot`` are hot,
    the next ``k_cold`` cold, so every assignment of that shape is equally likely.
    """
    if k_hot < 0 or k_cold < 0:
        raise ValueError("tier sizes must be >= 0")
    eligible = eligible_lines(lines, base_list)
    available = eligible.count()
    if k_hot + k_cold > available:
        raise ValueError(f"tiers of {k_hot} + {k_cold} lines exceed the {available} eligible lines of {base_list!r}")
    picked = sample_rows(eligible, k_hot + k_cold, seed, "tiers")
    tier = F.when(F.col("idx") < k_hot, F.lit("hot")).otherwise(F.lit("cold"))
    return picked.select(tier.alias("tier"), "line_id", "value")


def derive_tiers_by_fraction(lines: DataFrame, base_list: str, hot_fraction, cold_fraction, seed: int) -> DataFrame:
    """Tiers sized ``floor(E * fraction)`` of the E eligible lines."""
    fh, fc = exact_fraction(hot_fraction), exact_fraction(cold_fraction)
    if fh < 0 or fc < 0 or fh + fc > 1:
        raise ValueError("tier fractions must be >= 0 and sum to at most 1")
    available = eligible_lines(lines, base_list).count()
    return derive_tiers_by_count(lines, base_list, floor(available * fh), floor(available * fc), seed)


def filter_random(rows: DataFrame, probability, seed: int, keys: list[str], tag: str = "keep") -> DataFrame:
    """Keep each row independently with ``probability``, decided by a hash of ``keys``.

    ``probability`` is a number or a column with each row's own; a null one keeps nothing.
    """
    chance = probability if isinstance(probability, Column) else F.lit(float(probability))
    return rows.where(uniform(seed, tag, *[F.col(k) for k in keys]) < chance)


def number_rows(df: DataFrame, order_col: str, out: str = "row_id", buckets: int = 1024) -> DataFrame:
    """Dense 0-based position of every row in ascending ``order_col`` (unique)."""
    return number_in_order(df, [order_col], [range_bucket(df, order_col, buckets)], out)


def take_ordered(lines: DataFrame, list_name: str, k: int) -> DataFrame:
    """The ``k`` smallest lines of a list by code point: ``pos, value`` from 1."""
    values = scan_value_list(lines, list_name)
    top = take_smallest(values, ["value", "line_id"], k, [F.substring("value", 1, 1)], out="pos")
    return top.select(F.col("pos").cast("int").alias("pos"), "value")


def union_tiers(lines: DataFrame, hot_list: str, cold_list: str) -> DataFrame:
    """Hot lines then cold lines, duplicates kept: ``tier, line_id, value``."""
    hot = scan_value_list(lines, hot_list).select(F.lit("hot").alias("tier"), "line_id", "value")
    cold = scan_value_list(lines, cold_list).select(F.lit("cold").alias("tier"), "line_id", "value")
    return hot.unionByName(cold)


def subtract_values(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows whose ``value`` occurs nowhere on the right; surviving repeats stay.

    The right side is reduced to its distinct values first, so a value repeated
    many times on the right costs no more than one.
    """
    return left.join(right.select("value").distinct(), "value", "left_anti").select("line_id", "value")


def position_lines(lines: DataFrame, list_name: str) -> DataFrame:
    """Lines of a list numbered 0.. in ascending ``line_id``: ``pos, line_id, value``."""
    values = scan_value_list(lines, list_name)
    return number_rows(values, "line_id", out="pos")


def join_by_position(lines: DataFrame, left_list: str, right_list: str) -> DataFrame:
    """Zip two lists on their position, stopping at the shorter one."""
    left = position_lines(lines, left_list).select("pos", F.col("line_id").alias(f"{left_list}_line_id"), F.col("value").alias(left_list))
    right = position_lines(lines, right_list).select("pos", F.col("line_id").alias(f"{right_list}_line_id"), F.col("value").alias(right_list))
    return left.join(right, "pos", "inner")


def index_by_line_id(pool: DataFrame) -> DataFrame:
    """Re-number a pool's entries 0..size-1 in ascending ``line_id``."""
    return number_rows(pool.drop("idx"), "line_id", out="idx")


def sample_occurrences(rows: DataFrame, k: int, seed: int, keys: list[str], tag: str = "sample") -> DataFrame:
    """``min(k, n)`` row occurrences without replacement, keyed by ``keys``."""
    keyed = rows.withColumn("_h", hash52(seed, tag, *[F.col(c) for c in keys]))
    picked = take_smallest(keyed, ["_h", *keys], k, [hash_bucket(F.col("_h"))], out="_pos", base=0)
    return picked.drop("_h", "_pos")



def draw_weighted(candidates: DataFrame, k: int, seed: int, key: str, weight: str) -> DataFrame:
    """``min(k, n)`` rows without replacement, as if drawn one by one with chances in proportion to ``weight``.

    Each row waits for a random time that is exponential in its weight, and the first
    ``k`` are taken.  The times depend on the seed and the row's unique ``key`` alone.
    """
    wait = -F.log((hash52(seed, "weighted", F.col(key)) + 0.5) / F.lit(TWO_POW_52)) / F.col(weight)
    keyed = candidates.withColumn("_wait", wait)
    drawn = take_smallest(keyed, ["_wait", key], k, [F.floor(F.log2("_wait") * 16)], out="_pos")
    return drawn.drop("_wait", "_pos")
