"""Global positions and ordered selections without a single-task sort.

A plain ``row_number()`` over an unpartitioned window moves every row into one
task.  ``number_in_order`` instead splits rows into buckets by an expression
that rises with the wanted order, counts each bucket (a small aggregate),
turns the counts into starting offsets with a window over that small table,
and numbers rows inside each bucket.  Positions are dense, 0-based and
deterministic because the buckets are a pure function of each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skewlog.session import materialize

# Above this many rows an ordered selection is numbered by buckets instead of
# being collected through Spark's bounded top-k operator.
TOP_K_LIMIT = 100_000


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def number_in_order(
    df: DataFrame,
    order: Sequence[Column | str],
    bucket: Sequence[Column | str],
    out: str = "row_id",
    partition: Sequence[str] = (),
    running_sum: str | None = None,
) -> DataFrame:
    """Add ``out``: the dense 0-based position of each row in ``order``.

    ``bucket`` expressions must never decrease along ``order`` (ascending, nulls
    first), so that all rows of a lower bucket come first.  With ``partition``
    positions restart in every partition group.  With ``running_sum`` the
    column ``cum_<running_sum>`` holds the running total of that column up to
    and including each row, computed the same way.
    """
    order_cols = _cols(order)
    bucket_names = [f"_b{i}" for i in range(len(bucket))]
    keyed = df.select("*", *[c.alias(n) for c, n in zip(_cols(bucket), bucket_names)])
    group = list(partition) + bucket_names
    aggs = [F.count(F.lit(1)).alias("_size")]
    if running_sum:
        aggs.append(F.sum(running_sum).alias("_total"))
    sizes = keyed.groupBy(*group).agg(*aggs)
    before = Window.partitionBy(*partition).orderBy(*bucket_names).rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")]
    if running_sum:
        offset_cols.append(F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_sum_offset"))
    offsets = sizes.select(*[F.col(g).alias(f"_k{i}") for i, g in enumerate(group)], *offset_cols)
    cond = None
    for i, g in enumerate(group):
        c = keyed[g].eqNullSafe(offsets[f"_k{i}"])
        cond = c if cond is None else cond & c
    within = Window.partitionBy(*group).orderBy(*order_cols)
    numbered = keyed.join(offsets, cond, "inner").withColumn(
        out, (F.col("_offset") + F.row_number().over(within) - F.lit(1)).cast("long")
    )
    if running_sum:
        upto = within.rowsBetween(Window.unboundedPreceding, 0)
        numbered = numbered.withColumn(f"cum_{running_sum}", F.col("_sum_offset") + F.sum(running_sum).over(upto))
    return numbered.drop(*bucket_names, *[f"_k{i}" for i in range(len(group))], "_offset", "_sum_offset")


def hash_bucket(hash_col: Column, bits: int = 10) -> Column:
    """Top ``bits`` of a 52-bit hash: a bucket that rises with the hash."""
    return F.shiftright(hash_col, 52 - bits)


def range_bucket(df: DataFrame, col: str, buckets: int = 1024) -> Column:
    """Equal-width bucket of a numeric column between its minimum and maximum."""
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return F.lit(0)
    return F.width_bucket(F.col(col), F.lit(lo), F.lit(hi + 1), F.lit(buckets))


def take_smallest(
    df: DataFrame,
    order: Sequence[Column | str],
    k: int,
    bucket: Sequence[Column | str],
    out: str = "pos",
    base: int = 1,
) -> DataFrame:
    """The first ``k`` rows in ``order`` with their position ``out`` from ``base``.

    Small ``k`` uses Spark's top-k (each task keeps at most ``k`` rows); large
    ``k`` numbers rows by buckets and filters, so memory stays bounded.
    """
    order_cols = _cols(order)
    if k <= 0:
        return number_in_order(df, order, bucket, out).where(F.lit(False))
    if k <= TOP_K_LIMIT:
        top = df.orderBy(*order_cols).limit(k)
        return top.withColumn(out, (F.row_number().over(Window.orderBy(*order_cols)) - 1 + base).cast("long"))
    numbered = number_in_order(df, order, bucket, out)
    return numbered.where(F.col(out) < k).withColumn(out, F.col(out) + F.lit(base))


def number_globally(
    df: DataFrame, order: Sequence[Column | str], out: str = "row_id", running_sums: Sequence[str] = ()
) -> DataFrame:
    """Add ``out``, the dense 0-based position in ``order``, at any size and skew.

    One distributed sort deals rows to tasks by ranges of the whole order, so
    rows that agree in a first column still spread over tasks.  The sorted rows
    are written to shared storage with their place inside their range; counts
    per range, one small row each, then give every range its offset.  ``order``
    must decide between any two rows whose places matter.  For every column in
    ``running_sums``, ``cum_<column>`` is its total up to and including the row;
    nulls add nothing.
    """
    place = F.monotonically_increasing_id()
    ranged = df.orderBy(*_cols(order)).select(
        "*", F.shiftright(place, 33).alias("_range"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("_place")
    )
    ranged = materialize(ranged, "ordered")
    totals = [F.count(F.lit(1)).alias("_rows"), *[F.sum(F.coalesce(c, F.lit(0))).alias(f"_total_{c}") for c in running_sums]]
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ahead = lambda c, name: F.coalesce(F.sum(c).over(before), F.lit(0)).alias(name)
    offsets = ranged.groupBy("_range").agg(*totals).select(
        "_range", ahead("_rows", "_first"), *[ahead(f"_total_{c}", f"_before_{c}") for c in running_sums]
    )
    numbered = ranged.join(offsets, "_range")
    upto = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    sums = [
        (F.col(f"_before_{c}") + F.sum(F.coalesce(c, F.lit(0))).over(upto)).alias(f"cum_{c}") for c in running_sums
    ]
    return numbered.select(*df.columns, (F.col("_first") + F.col("_place")).alias(out), *sums)
