"""Estimate the settings and value lists that would reproduce an observed log.

* Tiers: per configuration and dimension, the values split into a frequent and a rare
  cluster by a few rounds of two-means on the logarithm of their counts.  The clusters
  become the hot and the cold list, and the hot one's share of rows the hot share.
* Time segments: see ``fit_time_segments``.

The result has the form of the tables that the generator loads: settings under their
stored names, and list lines.  ``as_tables`` turns it into these tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewlog.functions.ipv4 import long_to_ip
from skewlog.operators.distributions import fit_time_segments
from skewlog.schema import DIMENSIONS
from skewlog.session import materialize

ROUNDS = 6


def _lines(log: DataFrame) -> DataFrame:
    """``config_id, dimension, value, place``: one row per log row and dimension with a usable value.

    An address is written as in location lines, where a space separates the parts, so
    places lose theirs.  Malformed and unset values can't stand in a list.
    """
    word = lambda c: F.replace(F.coalesce(F.col(c), F.lit("")), F.lit(" "), F.lit("_"))
    place = F.when(F.col("src_province") != "", F.concat(F.lit(" "), word("src_province"), F.lit(" "), word("src_city"))).otherwise("")
    address = lambda c: F.when(F.col(c) > 0, long_to_ip(c))
    values = {"src": address("src_ip"), "dst": address("dst_ip"), "domain": F.col("domain"), "url": F.col("url")}
    entries = [F.struct(F.lit(d).alias("dimension"), v.alias("value"), (place if d == "src" else F.lit("")).alias("place")) for d, v in values.items()]
    return log.select("config_id", F.inline(F.array(*entries))).where("value != ''")


def value_tiers(log: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``config_id, dimension, line, n, hot``: every value as a list line, its rows, and whether it is frequent."""
    counts = _lines(log).groupBy("config_id", "dimension", "value").agg(F.count("*").alias("n"), F.mode("place", True).alias("place"))
    level = F.log2(F.col("n").cast("double")).alias("level")
    counts = materialize(counts.select("config_id", "dimension", F.concat("value", "place").alias("line"), "n", level), "value_counts")
    keys = ["config_id", "dimension"]
    # One row per configuration and dimension, which Spark broadcasts by its size.
    centres = counts.groupBy(*keys).agg(F.min("level").alias("low"), F.max("level").alias("high"))
    hot = (F.col("high") > F.col("low")) & (F.col("high") - F.col("level") < F.col("level") - F.col("low"))
    for _ in range(rounds):
        mean = lambda side, old: F.coalesce(F.avg(F.when(side, F.col("level"))), F.max(old)).alias(old)
        centres = materialize(counts.join(centres, keys).groupBy(*keys).agg(mean(~hot, "low"), mean(hot, "high")), "tier_centres")
    return counts.join(centres, keys).select(*keys, "line", "n", hot.alias("hot"))


def _decimal(number: Column, digits: int) -> Column:
    return number.cast(f"decimal(20,{digits})").cast("string")


def fit_workload_from_log(log: DataFrame) -> DataFrame:
    """``config_id, table, name, value``: settings and list lines per configuration.

    ``table`` is the table that a row belongs to, and ``name`` the setting or the list.
    A hot share has as few digits as leave room for the whole hot list, since the
    generator sizes its pools by the share's denominator.
    """
    tiers = materialize(value_tiers(log), "value_tiers")
    dimensions = F.create_map(*[F.lit(x) for pair in DIMENSIONS.items() for x in pair])
    prefix = F.element_at(dimensions, F.col("dimension"))
    list_name = lambda tier: F.concat(F.lit("config"), F.col("config_id").cast("string"), F.lit("_"), prefix, tier)
    table = F.when(F.col("dimension").isin("src", "dst"), "iplbs_lines").otherwise("host_lines")
    tier = F.when(F.col("hot"), "_h").otherwise("_l")
    lists = tiers.select("config_id", table.alias("table"), list_name(tier).alias("name"), F.col("line").alias("value"))

    in_hot = lambda c: F.sum(F.when(F.col("hot"), c).otherwise(0))
    sizes = tiers.groupBy("config_id", "dimension").agg(in_hot(F.col("n")).alias("hot_rows"), in_hot(F.lit(1)).alias("hot_values"), F.sum("n").alias("rows"))
    room = F.pow(F.lit(10.0), F.least(F.greatest(F.floor(F.log10(F.col("rows") / F.greatest("hot_values", F.lit(1)))), F.lit(1)), F.lit(4)))
    share = _decimal(F.round(F.col("hot_rows") / F.col("rows") * room) / room, 4)
    setting = lambda name, value: F.struct(name.alias("name"), value.alias("value"))
    shares = sizes.select(
        "config_id",
        F.inline(F.array(
            setting(F.concat(prefix, F.lit(".factor")), share),
            *[setting(F.concat(F.lit("input."), prefix, F.lit(f"{t}.file")), list_name(F.lit(t))) for t in ("_h", "_l")],
        )),
    )

    segments = F.array_sort(F.collect_list(F.struct("segment", "start_ms", "end_ms", "weight")))
    times = fit_time_segments(log).groupBy("config_id").agg(segments.alias("s"), F.sum("n").alias("n"))
    points = F.concat(F.transform("s", lambda s: s["start_ms"]), F.array(F.element_at("s", -1)["end_ms"]))
    timed = times.select(
        "config_id",
        F.inline(F.array(
            setting(F.lit("count"), F.col("n").cast("string")),
            setting(F.lit("discontinuity.point"), F.concat_ws(",", points.cast("array<string>"))),
            setting(F.lit("distribution"), F.concat_ws(",", F.transform("s", lambda s: _decimal(s["weight"], 8)))),
        )),
    )
    settings = shares.unionByName(timed).select("config_id", F.lit("workload_settings").alias("table"), "name", "value")
    return settings.unionByName(lists)


def as_tables(fitted: DataFrame) -> dict[str, DataFrame]:
    """The generator's tables from ``fit_workload_from_log``; the workloads are named ``config<id>``."""
    numbered = materialize(fitted.withColumn("id", F.monotonically_increasing_id()), "fitted_workloads")
    lines = lambda table: numbered.where(F.col("table") == table).select(F.col("id").alias("line_id"), F.col("name").alias("list_name"), F.col("value").alias("line"))
    workload = F.concat(F.lit("config"), F.col("config_id").cast("string")).alias("workload")
    settings = numbered.where("table = 'workload_settings'").select(F.col("id").alias("setting_id"), workload, "name", "value")
    return {"workload_settings": settings, "host_lines": lines("host_lines"), "iplbs_lines": lines("iplbs_lines")}
