"""Frequency reports and other aggregations of the typed access log.

All counts are hash aggregations with map-side partial aggregation, so a value
that holds a third of all rows is reduced inside each task before anything is
shuffled.  Addresses are grouped as numbers and written dotted only after
counting, and calendar hours are grouped as hour numbers when the zone offset
is a whole number of hours, so per-row formatting is avoided.
"""

from __future__ import annotations

from fractions import Fraction
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skewlog.functions.calendar import DEFAULT_ZONE, calendar_columns, fixed_offset_ms, hour_bucket
from skewlog.functions.ipv4 import long_to_ip, low_32
from skewlog.operators.ordering import number_globally
from skewlog.operators.repeats import count_copies
from skewlog.schema import LOG_COLUMNS, LOG_DEFAULTS, LOG_TYPES, PROFILE_FIELDS

REPORTS = ("time", "sip", "dip", "domain", "url")
HOUR_MS = 3_600_000


def _whole_hour_offset(zone: str) -> bool:
    """True for zones that are a fixed offset of whole hours ('UTC', '+08:00')."""
    offset = fixed_offset_ms(zone)
    return offset is not None and offset % HOUR_MS == 0


def hour_key(ts_ms: Column, zone: str) -> Column:
    """A grouping key for the calendar hour: the UTC hour number when possible."""
    if _whole_hour_offset(zone):
        return F.floor(ts_ms / HOUR_MS).cast("long")
    return hour_bucket(ts_ms, zone)


def hour_key_text(key: Column, zone: str) -> Column:
    """'yyyy-MM-dd HH' of a key made by ``hour_key``."""
    if _whole_hour_offset(zone):
        # A time inside the hour; for negative hours the last one, as the first may lie below 64 bits.
        return hour_bucket(F.when(key < 0, (key + 1) * HOUR_MS - 1).otherwise(key * HOUR_MS), zone)
    return key


def count_by_value(log: DataFrame, col: str = "domain") -> DataFrame:
    """Rows per exact value, null included as one value: ``value, n``."""
    return log.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def count_by_ip(log: DataFrame, col: str = "src_ip") -> DataFrame:
    """Rows per numeric address with its dotted text: ``<col>, ip, n``."""
    counts = log.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(col, long_to_ip(col).alias("ip"), "n")


def count_by_hour(log: DataFrame, zone: str = DEFAULT_ZONE, ts_col: str = "ts_ms") -> DataFrame:
    """Rows per 'yyyy-MM-dd HH' of the time in ``zone``; null times are skipped."""
    ts = F.col(ts_col)
    counts = log.where(ts.isNotNull()).groupBy(hour_key(ts, zone).alias("_h")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(hour_key_text(F.col("_h"), zone).alias("hour_bucket"), "n")


def profile_entries(log: DataFrame, zone: str = DEFAULT_ZONE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot the five profiled fields to ``report, _num, _text`` rows (plus ``keep``)."""
    null_long, null_text = F.lit(None).cast("long"), F.lit(None).cast("string")
    hour = hour_key(F.col("ts_ms"), zone)
    if _whole_hour_offset(zone):
        time_text, time_num = null_text, hour
    else:
        time_text, time_num = hour, null_long
    entries = F.array(
        F.struct(F.lit("time").alias("report"), time_text.alias("_text"), time_num.alias("_num")),
        F.struct(F.lit("sip").alias("report"), null_text.alias("_text"), low_32("src_ip").alias("_num")),
        F.struct(F.lit("dip").alias("report"), null_text.alias("_text"), low_32("dst_ip").alias("_num")),
        F.struct(F.lit("domain").alias("report"), F.col("domain").alias("_text"), null_long.alias("_num")),
        F.struct(F.lit("url").alias("report"), F.col("url").alias("_text"), null_long.alias("_num")),
    )
    exploded = log.select(*keep, F.inline(entries))
    no_time = (F.col("report") == "time") & F.col("_text").isNull() & F.col("_num").isNull()
    return exploded.where(~no_time)


def report_key(zone: str = DEFAULT_ZONE) -> Column:
    """Display key of an aggregated profile entry."""
    report = F.col("report")
    return (
        F.when(report == "time", hour_key_text(F.col("_num"), zone) if _whole_hour_offset(zone) else F.col("_text"))
        .when(report.isin("sip", "dip"), long_to_ip("_num"))
        .otherwise(F.col("_text"))
    )


def profile_log(log: DataFrame, zone: str = DEFAULT_ZONE, by: tuple[str, ...] = ()) -> DataFrame:
    """All five reports in one scan and one shuffle: ``[by...], report, key, n``.

    Addresses group on their low 32 bits, so every dotted key is one row.
    """
    counts = profile_entries(log.select(*by, *PROFILE_FIELDS), zone, keep=by).groupBy(*by, "report", "_num", "_text").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.select(*by, "report", report_key(zone).alias("key"), "n")


def rank_report(report: DataFrame, key: str, partition: tuple[str, ...] = ("report",)) -> DataFrame:
    """Add ``pos`` from 1: 'time' rows by key, other reports by n descending then key."""
    is_time = F.col("report") == "time"
    order = [F.when(is_time, F.lit(0)).otherwise(-F.col("n")), F.col(key).asc_nulls_first()]
    numbered = number_globally(report, [*partition, *order], out="_at")
    firsts = numbered.groupBy(*partition).agg(F.min("_at").alias("_first"))
    return numbered.join(firsts, [*partition]).select(
        *report.columns, (F.col("_at") - F.col("_first") + 1).cast("int").alias("pos")
    )


def sort_report(report: DataFrame, key: str = "value", count: str = "n") -> DataFrame:
    """Report rows with ``pos`` 1..r by count descending, then key (null first)."""
    order = [F.col(count).desc(), F.col(key).asc_nulls_first()]
    numbered = number_globally(report, order, out="pos")
    return numbered.select((F.col("pos") + 1).cast("int").alias("pos"), key, count)


def project_log_fields(log: DataFrame) -> DataFrame:
    """The five profiled fields, unchanged."""
    return log.select(*PROFILE_FIELDS)


def project_log_record(partial: DataFrame) -> DataFrame:
    """All 21 record columns in order; absent columns take the record's defaults."""
    present = set(partial.columns)
    cols = [
        F.col(c).cast(LOG_TYPES[c]).alias(c) if c in present else F.lit(LOG_DEFAULTS[c]).cast(LOG_TYPES[c]).alias(c)
        for c in LOG_COLUMNS
    ]
    return partial.select(*cols)


def add_calendar_columns(log: DataFrame, zone: str = DEFAULT_ZONE, hour_clock: int = 24) -> DataFrame:
    """``ts_ms`` with its ``year_month``, ``day`` and ``hour`` in ``zone``."""
    cal = calendar_columns("ts_ms", zone, hour_clock)
    return log.select("ts_ms", *[c.alias(n) for n, c in cal.items()])


def decode_ip_columns(log: DataFrame) -> DataFrame:
    """Source and destination addresses with their dotted text."""
    return log.select("src_ip", long_to_ip("src_ip").alias("src_text"), "dst_ip", long_to_ip("dst_ip").alias("dst_text"))


def count_by_province_city(log: DataFrame) -> DataFrame:
    return log.groupBy("src_province", "src_city").agg(F.count(F.lit(1)).alias("n"))


def count_by_ip_pair(log: DataFrame) -> DataFrame:
    counts = log.groupBy("src_ip", "dst_ip").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("src_ip", "dst_ip", long_to_ip("src_ip").alias("src_text"), long_to_ip("dst_ip").alias("dst_text"), "n")


def top_k_per_group(
    counts: DataFrame, group: list[str], item: str, k: int, salt_buckets: int = 64, rank_col: str = "rank"
) -> DataFrame:
    """The ``k`` items with the highest ``n`` in every group, ties by item.

    Two phases keep every task bounded even when one group is huge: first the
    top ``k`` within (group, hash of item mod ``salt_buckets``), then the top
    ``k`` among those few candidates per group.  The overall top ``k`` of a
    group is always inside the top ``k`` of its own sub-group, so the result
    is exact.
    """
    order = [F.col("n").desc(), F.col(item).asc()]
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64(item), F.lit(salt_buckets)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
    candidates = first.where(F.col("_r") <= k).drop("_r", "_salt")
    ranked = candidates.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k)


def top_domains_by_hour(log: DataFrame, k: int = 10, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The ``k`` most frequent domains of every hour: ``hour_bucket, rank, domain, n``."""
    rows = log.where(F.col("ts_ms").isNotNull() & F.col("domain").isNotNull())
    counts = rows.groupBy(hour_key(F.col("ts_ms"), zone).alias("_h"), "domain").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(counts, ["_h"], "domain", k)
    return top.select(hour_key_text(F.col("_h"), zone).alias("hour_bucket"), F.col("rank").cast("int"), "domain", "n")


DISTINCT_DIMENSIONS = ("src_ip", "dst_ip", "domain", "url")


def dimension_values(log: DataFrame, with_nulls: bool = False) -> DataFrame:
    """``config_id, dimension, value`` with every dimension's value as text; nulls only on request."""
    entries = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in DISTINCT_DIMENSIONS])
    values = log.select("config_id", F.inline(entries))
    return values if with_nulls else values.where(F.col("value").isNotNull())


def count_distinct_by_dimension(log: DataFrame) -> DataFrame:
    """Distinct non-null values per (config_id, dimension), and per dimension for the whole log (config_id null).

    Distinct (config, dimension, value) triples are formed once; grouping sets
    then count them per config and, after a second distinct on (dimension,
    value), for the whole log.
    """
    distinct = dimension_values(log, with_nulls=True).distinct()
    counted = distinct.groupingSets(
        [["config_id", "dimension", "value"], ["dimension", "value"]], "config_id", "dimension", "value"
    ).agg(F.grouping_id().alias("_g"))
    totals = counted.groupBy("config_id", "dimension", "_g").agg(F.count("value").alias("n_distinct"))
    return totals.select("config_id", "dimension", "n_distinct")


def compare_profiles_by_config(log: DataFrame, config_a: int, config_b: int) -> DataFrame:
    """Domain counts and shares of two configurations side by side."""
    rows = log.where(F.col("config_id").isin(config_a, config_b) & F.col("domain").isNotNull())
    counts = rows.groupBy("domain").agg(
        F.count(F.when(F.col("config_id") == config_a, 1)).alias("n_a"),
        F.count(F.when(F.col("config_id") == config_b, 1)).alias("n_b"),
    )
    t_a, t_b = counts.agg(F.sum("n_a"), F.sum("n_b")).first()
    share_a = F.col("n_a") / F.lit(float(t_a or 0) or None)
    share_b = F.col("n_b") / F.lit(float(t_b or 0) or None)
    return counts.select(
        "domain", "n_a", "n_b", share_a.alias("share_a"), share_b.alias("share_b"), (share_a - share_b).alias("diff")
    )


def derive_hot_tier_from_log(log: DataFrame, share="0.9") -> DataFrame:
    """Most frequent domains, by count then name, until they cover ``share`` of rows.

    Ranks and running totals come from bucketed numbering, so no step sorts
    every domain in one task.  Shares are compared in exact integer arithmetic.
    """
    target = Fraction(str(share))
    counts = count_by_value(log.where(F.col("domain").isNotNull()), "domain").withColumnRenamed("value", "domain")
    total = counts.agg(F.sum("n")).first()[0] or 0
    order = [F.col("n").desc(), F.col("domain").asc()]
    ranked = number_globally(counts, order, "rank", ["n"])
    before = F.col("cum_n") - F.col("n")
    keep = before * F.lit(target.denominator) < F.lit(target.numerator) * F.lit(total)
    return ranked.where(keep).select(
        (F.col("rank") + 1).cast("int").alias("rank"), "domain", "n",
        (F.col("cum_n") / F.lit(float(total) if total else 1.0)).alias("cum_share"),
    )


def hot_rows_by_config(log: DataFrame, hot_values: DataFrame) -> DataFrame:
    """Per config: ``rows`` and ``hot_rows`` (domain equal to a hot value).

    The log is first reduced to (config, domain) counts, so the join with the
    hot list sees each domain once per config however skewed the log is; the
    hot list is reduced to distinct values so repeated lines never multiply.
    """
    counts = log.groupBy("config_id", "domain").agg(F.count(F.lit(1)).alias("_n"))
    hot = hot_values.select(F.col("value").alias("_hot")).distinct()
    flagged = counts.join(hot, F.col("domain") == F.col("_hot"), "left")
    return flagged.groupBy("config_id").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_hot").isNotNull(), F.col("_n"))), F.lit(0)).cast("long").alias("hot_rows"),
    )


def hot_share_by_config(log: DataFrame, hot_values: DataFrame) -> DataFrame:
    """Per config: rows, rows whose domain is a hot value, and their share."""
    agg = hot_rows_by_config(log, hot_values)
    return agg.select("config_id", "rows", "hot_rows", (F.col("hot_rows") / F.col("rows")).alias("hot_share"))


def segment_of(ts_ms: Column, breakpoints: list[int]) -> Column:
    """Index of the segment b_i <= t < b_(i+1) (the last also holds b_m); -1 outside."""
    expr = F.when(ts_ms.isNull(), F.lit(None).cast("int"))
    last = len(breakpoints) - 2
    for i in range(last + 1):
        lo, hi = breakpoints[i], breakpoints[i + 1]
        upper = ts_ms <= hi if i == last else ts_ms < hi
        expr = expr.when((ts_ms >= lo) & upper, F.lit(i))
    return expr.otherwise(F.lit(-1))


def segment_share_by_config(log: DataFrame, breakpoints: list[int]) -> DataFrame:
    """Rows per (config, time segment) and their share of the config's timed rows."""
    rows = log.where(F.col("ts_ms").isNotNull()).select("config_id", segment_of(F.col("ts_ms"), breakpoints).alias("segment"))
    counts = rows.groupBy("config_id", "segment").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("config_id"))
    return counts.select("config_id", "segment", "n", (F.col("n") / total).alias("share"))


def slot_time(ts_ms: Column, width: int) -> Column:
    """One time for all times of the same ``width`` milliseconds.

    For negative times it is the last of them, as the first may lie below 64 bits.
    """
    after = ts_ms + 1
    return F.when(ts_ms < 0, after - after % width - 1).otherwise(ts_ms - ts_ms % width)


def audit_calendar_columns(log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rows whose stored day or hour disagrees with their time, grouped by both versions.

    With a fixed offset, all times of an hour have the same day and hour.  Rows are then
    counted by stored values and hour first, and calendar text is made once for each count.
    """
    rows = log.where(F.col("ts_ms").isNotNull())
    offset = fixed_offset_ms(zone)
    if offset is None:
        counts = rows.select("day", "hour", "ts_ms", F.lit(1).cast("long").alias("n"))
    else:
        slot = slot_time(F.col("ts_ms"), gcd(offset, HOUR_MS)).alias("_slot")
        # Text made from the slot itself would be compared row by row, as Spark filters on grouping keys before it counts.
        counts = rows.groupBy("day", "hour", slot).agg(F.min("ts_ms").alias("ts_ms"), F.count(F.lit(1)).alias("n"))
    cal = calendar_columns("ts_ms", zone, 24)
    both = counts.select("day", "hour", cal["day"].alias("true_day"), cal["hour"].alias("true_hour"), "n")
    differs = ~F.col("day").eqNullSafe(F.col("true_day")) | ~F.col("hour").eqNullSafe(F.col("true_hour"))
    return both.where(differs).groupBy("day", "hour", "true_day", "true_hour").agg(F.sum("n").alias("n"))


def dedup_access_log(log: DataFrame) -> DataFrame:
    """One row per distinct 21-column row, nulls equal, with ``copies``."""
    return count_copies(log.select(*LOG_COLUMNS))
