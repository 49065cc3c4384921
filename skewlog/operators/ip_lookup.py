"""A lookup table of disjoint CIDR blocks, each with the label of the most specific range.

Ranges nest and overlap.  An address belongs to the shortest range that contains it, of
equally short ones to that with the smallest id.  The address space is cut at some of
the ranges' own starts into slices with about equally many ranges.  A slice needs the
ranges that begin or end in it, and of those that cover it whole only the most specific.
A sweep over each slice gives pieces with one label each; neighbours of equal label are
joined again across slices, and each joined range splits into the fewest aligned blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewlog.functions.ipv4 import long_to_ip
from skewlog.operators.ranges import merge_overlapping_ip_ranges

SLICES = 256
LAST_ADDRESS = (1 << 32) - 1


def sweep(ranges: pd.DataFrame) -> Iterator[tuple[int, int, str | None]]:
    """Pieces ``(start, end, label)`` of one slice, each within the most specific of its ranges."""
    rows = sorted(ranges[["start_ip", "end_ip", "length", "section_id", "label"]].itertuples(index=False, name=None))
    bounds = sorted({r[0] for r in rows} | {r[1] + 1 for r in rows})
    open_, begun = [], 0
    for start, following in zip(bounds, bounds[1:]):
        while begun < len(rows) and rows[begun][0] <= start:
            _, end, length, section_id, label = rows[begun]
            heapq.heappush(open_, (length, section_id, end, label))
            begun += 1
        while open_ and open_[0][2] < start:
            heapq.heappop(open_)
        if open_:
            yield start, following - 1, open_[0][3]


def most_specific_ranges(ranges: DataFrame, slices: int = SLICES) -> DataFrame:
    """Disjoint ``start_ip, end_ip, label`` that give each covered address the label of its most specific range."""
    cuts = ranges.agg(F.percentile_approx("start_ip", [i / slices for i in range(1, slices)])).first()[0] or []
    cuts = sorted({0, *cuts})
    firsts = F.lit(cuts).cast("array<bigint>")
    ends = F.lit([c - 1 for c in cuts[1:]] + [LAST_ADDRESS]).cast("array<bigint>")
    slice_of = lambda ip: F.size(F.filter(firsts, lambda c: c <= ip)) - 1
    spread = ranges.select("*", F.explode(F.sequence(slice_of(F.col("start_ip")), slice_of(F.col("end_ip")))).alias("slice"))
    low, high = F.get(firsts, F.col("slice")), F.get(ends, F.col("slice"))
    clipped = spread.select(
        "slice", F.greatest("start_ip", low).alias("start_ip"), F.least("end_ip", high).alias("end_ip"), "length", "section_id", "label"
    )
    whole = (F.col("start_ip") == low) & (F.col("end_ip") == high)
    rank = F.struct("length", "section_id")
    best = clipped.where(whole).groupBy("slice", "start_ip", "end_ip").agg(F.min_by(F.struct("length", "section_id", "label"), rank).alias("r"))
    needed = clipped.where(~whole).unionByName(best.select("slice", "start_ip", "end_ip", "r.*"))

    def pieces(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(sweep(group), columns=["start_ip", "end_ip", "label"])

    return needed.groupBy("slice").applyInPandas(pieces, "start_ip long, end_ip long, label string")


def _block_size(bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bits)


def split_into_blocks(start: Column, end: Column) -> Column:
    """The fewest aligned blocks that cover a range exactly, as structs of ``first`` and ``bits``.

    A block holds ``2**bits`` addresses.  Blocks grow from the start as far as their
    alignment and the range's end allow, and shrink again towards the end.
    """
    state = F.struct(start.alias("at"), F.array().cast("array<struct<first:bigint,bits:int>>").alias("blocks"))

    def step(s: Column, k: Column) -> Column:
        bits = F.when(k <= 32, k).otherwise(F.lit(65) - k)
        fits = s["at"] + _block_size(bits) <= end + 1
        due = fits & ((k > 32) | (s["at"].bitwiseAND(_block_size(bits)) != 0))
        block = F.struct(s["at"].alias("first"), bits.alias("bits"))
        return F.struct(
            F.when(due, s["at"] + _block_size(bits)).otherwise(s["at"]).alias("at"),
            F.when(due, F.array_append(s["blocks"], block)).otherwise(s["blocks"]).alias("blocks"),
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(65)), state, step, lambda s: s["blocks"])


def build_ip_lookup(ranges: DataFrame) -> DataFrame:
    """``block, start_ip, end_ip, label``: the fewest blocks for the addresses of each label.

    ``ranges`` are valid ones with ``section_id, start_ip, end_ip, length, label``.
    """
    merged = merge_overlapping_ip_ranges(most_specific_ranges(ranges))
    blocks = merged.select("label", F.inline(split_into_blocks(F.col("start_ip"), F.col("end_ip"))))
    last = F.col("first") + _block_size(F.col("bits")) - 1
    name = F.concat(long_to_ip("first"), F.lit("/"), (F.lit(32) - F.col("bits")).cast("string"))
    return blocks.select(name.alias("block"), F.col("first").alias("start_ip"), last.alias("end_ip"), "label")
