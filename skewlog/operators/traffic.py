"""Visits, traffic between places and logs without skew, from the access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skewlog.functions.draws import uniform
from skewlog.operators.repeats import small_side

VISIT_GAP_MS = 30 * 60 * 1000


def sessionize(log: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Visits of each source address: ``src_ip, start_ms, end_ms, n, domains``.

    A visit ends where the next request comes more than ``gap_ms`` later.  Requests
    in the same slot of ``gap_ms`` are never further apart, so rows are first
    counted by slot; only slots are then ordered, of which even the busiest address
    has few.  Rows without a time (null or 0) or address (null or -1) are left out.
    """
    before_zero = (F.col("ts_ms") < 0) & (F.col("ts_ms") % gap_ms != 0)
    slot = F.expr(f"ts_ms div {gap_ms}") - before_zero.cast("long")
    slots = (
        log.where("ts_ms != 0 and src_ip != -1")
        .groupBy("src_ip", slot.alias("slot"), "domain")
        .agg(F.min("ts_ms").alias("lo"), F.max("ts_ms").alias("hi"), F.count("*").alias("n"))
    )
    in_order = Window.partitionBy("src_ip").orderBy("slot")
    gap = F.try_subtract(F.col("lo"), F.lag("hi").over(in_order))
    ordered = slots.groupBy("src_ip", "slot").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    starts = ordered.withColumn("begins", F.when(F.coalesce(gap > gap_ms, F.lit(True)), F.col("lo")))
    starts = starts.select("src_ip", "slot", F.last("begins", ignorenulls=True).over(in_order).alias("start_ms"))
    by_domain = (
        slots.join(starts, ["src_ip", "slot"])
        .groupBy("src_ip", "start_ms", "domain")
        .agg(F.max("hi").alias("hi"), F.sum("n").alias("n"))
    )
    return by_domain.groupBy("src_ip", "start_ms").agg(
        F.max("hi").alias("end_ms"), F.sum("n").alias("n"), F.count("domain").alias("domains")
    )


def count_between_provinces(log: DataFrame, locations: DataFrame) -> DataFrame:
    """Log rows per ``src_province, dst_province``; ``locations`` has ``ip_num, province``.

    An address listed with several provinces takes the most frequent one, the
    smallest of equals.  The log is counted by address before it meets the places.
    """
    listed = locations.where("ip_num != -1 and province != ''").groupBy("ip_num", "province").agg(F.count("*").alias("lines"))
    places = listed.groupBy("ip_num").agg(F.min_by("province", F.struct(-F.col("lines"), "province")).alias("dst_province"))
    counts = log.groupBy("src_province", "dst_ip").agg(F.count("*").alias("rows"))
    placed = counts.join(places, counts["dst_ip"] == places["ip_num"], "left")
    return placed.groupBy("src_province", "dst_province").agg(F.sum("rows").alias("n"))


def balance_by_domain(log: DataFrame, k: int, seed: int, keys: list[str]) -> DataFrame:
    """About ``k`` rows of every domain that has more, all rows of the others, with their ``weight``.

    ``keys`` identify a row occurrence; a hash of them decides whether it stays.
    ``weight`` is the number of log rows that a kept row stands for.  At most one domain
    in ``k`` rows is frequent; their counts go to the rows, which stay where they are.
    """
    frequent = log.groupBy(F.col("domain").alias("_domain")).agg(F.count("*").alias("_n")).where(F.col("_n") > k)
    frequent = small_side(frequent, "frequent_domains")
    counted = log.join(frequent, log["domain"].eqNullSafe(frequent["_domain"]), "left")
    weight = F.coalesce(F.col("_n") / float(k), F.lit(1.0))
    kept = counted.withColumn("weight", weight).where(uniform(seed, "balance", *[F.col(c) for c in keys]) * F.col("weight") < 1)
    return kept.drop("_domain", "_n")
