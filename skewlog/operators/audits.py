"""Quality checks of value lists and IP location lines before pools are built."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlog.functions.ipv4 import ip_to_long, long_to_ip
from skewlog.sources.value_lists import scan_ip_locations


def encode_ip_column(locations: DataFrame) -> DataFrame:
    """``line_id, ip_text, ip`` for the address token of every location line."""
    return locations.select("line_id", F.col("ip").alias("ip_text"), ip_to_long("ip").alias("ip"))


def validate_ip_location_lines(lines: DataFrame) -> DataFrame:
    """Bad location lines with the first reason that applies: 'empty', 'address' or 'tokens'."""
    tokens = F.split(F.col("line"), " ", -1)
    first = F.coalesce(F.get(tokens, 0), F.lit(""))
    reason = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(ip_to_long(first) == -1, F.lit("address"))
        .when((F.size(tokens) != 3) | F.exists(tokens, lambda t: t == ""), F.lit("tokens"))
    )
    checked = lines.select("line_id", "list_name", "line", reason.alias("reason"))
    return checked.where(F.col("reason").isNotNull())


def ip_location_conflicts(lines: DataFrame) -> DataFrame:
    """Addresses listed with two or more distinct places ('province city').

    Distinct (address, place) pairs are formed first, so repeated lines cost
    nothing extra and each address's list holds only its distinct places.
    """
    loc = scan_ip_locations(lines).select(
        ip_to_long("ip").alias("ip"), F.concat_ws(" ", "province", "city").alias("place")
    )
    pairs = loc.where(F.col("ip").isNotNull() & (F.col("ip") != -1)).distinct()
    grouped = pairs.groupBy("ip").agg(F.count(F.lit(1)).alias("n_places"), F.collect_list("place").alias("places"))
    return grouped.where(F.col("n_places") >= 2).select(
        "ip", long_to_ip("ip").alias("ip_text"), F.col("n_places").cast("int"), F.array_sort("places").alias("places")
    )


def find_tier_overlap(lines: DataFrame, dimension: str) -> DataFrame:
    """Non-empty values found in both '<dimension>_h' and '<dimension>_l', with their line counts."""
    hot, cold = f"{dimension}_h", f"{dimension}_l"
    counts = (
        lines.where(F.col("list_name").isin(hot, cold) & (F.col("line") != ""))
        .groupBy(F.col("line").alias("value"))
        .agg(
            F.count(F.when(F.col("list_name") == hot, 1)).alias("n_hot"),
            F.count(F.when(F.col("list_name") == cold, 1)).alias("n_cold"),
        )
    )
    both = counts.where((F.col("n_hot") > 0) & (F.col("n_cold") > 0))
    return both.select(F.lit(dimension).alias("dimension"), "value", "n_hot", "n_cold")


LINE_FAULTS = {
    "empty": lambda v: F.length(v) == 0,
    "padded": lambda v: (F.length(v) > 0) & v.rlike(r"\A\s|\s\z"),
    "control": lambda v: v.rlike("[\t\r\n]"),
    "upper": lambda v: v.rlike(r"\p{Lu}"),
    "non_ascii": lambda v: v.rlike(r"[^\x00-\x7F]"),
    "long": lambda v: F.length(v) > 255,
}


def audit_value_lists(lines: DataFrame) -> DataFrame:
    """Lines per (list, fault) with the list's total line count.

    Per-line faults are counted in one aggregation.  'repeated' lines (text
    seen on an earlier line of the same list) number ``copies - 1`` per
    distinct text, so no line has to be compared with its predecessors.
    """
    v = F.col("line")
    per_line = lines.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(test(v), 1)).alias(name) for name, test in LINE_FAULTS.items()],
    )
    repeats = (
        lines.groupBy("list_name", "line").agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("list_name").agg(F.sum(F.col("_c") - 1).cast("long").alias("repeated"))
    )
    wide = per_line.join(repeats, "list_name")
    faults = list(LINE_FAULTS) + ["repeated"]
    stacked = wide.select(
        "list_name", "lines",
        F.inline(F.array(*[F.struct(F.lit(f).alias("fault"), F.col(f).cast("long").alias("n")) for f in faults])),
    )
    return stacked.where(F.col("n") > 0).select("list_name", "fault", "n", "lines")
