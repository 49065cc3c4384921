"""Structured Streaming jobs over a growing access log or raw-line folder.

Counting jobs keep a table of per-micro-batch partial counts: every batch
aggregates its own rows and overwrites the folder named by its batch id.
Spark replays an unfinished batch with the same id and the same input after a
restart from the checkpoint, so the overwrite makes each batch count exactly
once, and the state never grows with the number of distinct keys.  The current
result is the sum of the partials (``current_counts``), which stays exact for
late rows because nothing is ever closed or dropped.

De-duplication keeps every distinct row as streaming state (the RocksDB state
store suits large state) and appends first occurrences through the
exactly-once file sink.  The hourly counts with a lateness allowance use an
event-time watermark, so hours close and late rows are dropped by design.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewlog.functions.calendar import DEFAULT_ZONE
from skewlog.functions.draws import uniform
from skewlog.operators import profile, ranges
from skewlog.operators.profile import hour_key, hour_key_text, profile_entries, report_key
from skewlog.schema import LOG_COLUMNS, LOG_SCHEMA
from skewlog.session import scratch_dir
from skewlog.sources import logfiles
from skewlog.sources.tables import read_table, table_path
from skewlog.sources.value_lists import scan_value_list

RAW_SCHEMA = "line_id bigint, file_name string, line string"


def source_path(table_dir: str, name: str) -> str:
    """Stream path of a table: its folder, or a glob matching exactly its one file."""
    path = table_path(table_dir, name)
    if os.path.isdir(path):
        return path
    return f"{table_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


# Batches are bounded by size, so that many small files don't make many small batches.
BYTES_PER_BATCH = 1 << 30


def log_stream(spark: SparkSession, path: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """The typed log read as a stream, oldest files first."""
    return (
        spark.readStream.schema(LOG_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch)
        .option("latestFirst", "false").parquet(path)
    )


def raw_stream(spark: SparkSession, path: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    return spark.readStream.schema(RAW_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch).parquet(path)


def run_partial_counts(
    stream: DataFrame, out_dir: str, partial: Callable[[DataFrame], DataFrame], available_now: bool = True
) -> None:
    """Write ``partial(batch)`` of every micro-batch to ``out_dir/partials/batch=<id>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{out_dir}/partials/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/_checkpoint")
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    if available_now:
        query.awaitTermination()


def current_counts(spark: SparkSession, out_dir: str, keys: list[str], sums: list[str]) -> DataFrame:
    """The running result: partial counts summed per key."""
    partials = spark.read.parquet(f"{out_dir}/partials")
    return partials.groupBy(*keys).agg(*[F.sum(s).cast("long").alias(s) for s in sums])


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or scratch_dir(spark, name)).rstrip("/")


def stream_count_by_hour(spark: SparkSession, table_dir: str, out_dir: str | None = None, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Hourly row counts kept current as log files arrive; late rows still count."""
    out = _out(spark, out_dir, "stream_count_by_hour")

    def partial(batch: DataFrame) -> DataFrame:
        rows = batch.where(F.col("ts_ms").isNotNull())
        return rows.groupBy(hour_key(F.col("ts_ms"), zone).alias("_h")).agg(F.count(F.lit(1)).alias("n"))

    run_partial_counts(log_stream(spark, source_path(table_dir, "access_log")), out, partial)
    counts = current_counts(spark, out, ["_h"], ["n"])
    return counts.select(hour_key_text(F.col("_h"), zone).alias("hour_bucket"), "n")


def stream_profile_log(spark: SparkSession, table_dir: str, out_dir: str | None = None, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The five frequency reports kept current as the log grows."""
    out = _out(spark, out_dir, "stream_profile_log")

    def partial(batch: DataFrame) -> DataFrame:
        entries = profile_entries(batch, zone)
        return entries.groupBy("report", "_num", "_text").agg(F.count(F.lit(1)).alias("n"))

    run_partial_counts(log_stream(spark, source_path(table_dir, "access_log")), out, partial)
    counts = current_counts(spark, out, ["report", "_num", "_text"], ["n"])
    return counts.select("report", report_key(zone).alias("key"), "n")


def stream_top_domains_by_hour(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, k: int = 10, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """The top ``k`` domains of every hour, from per-batch (hour, domain) partial counts."""
    out = _out(spark, out_dir, "stream_top_domains_by_hour")

    def partial(batch: DataFrame) -> DataFrame:
        rows = batch.where(F.col("ts_ms").isNotNull() & F.col("domain").isNotNull())
        return rows.groupBy(hour_key(F.col("ts_ms"), zone).alias("_h"), "domain").agg(F.count(F.lit(1)).alias("n"))

    run_partial_counts(log_stream(spark, source_path(table_dir, "access_log")), out, partial)
    top = profile.top_k_per_group(current_counts(spark, out, ["_h", "domain"], ["n"]), ["_h"], "domain", k)
    return top.select(hour_key_text(F.col("_h"), zone).alias("hour_bucket"), F.col("rank").cast("int"), "domain", "n")


def stream_hot_share_by_config(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, hot_list: str = "domain_h"
) -> DataFrame:
    """Share of hot-domain rows per configuration; the hot list is read once as a static table."""
    out = _out(spark, out_dir, "stream_hot_share_by_config")
    hot = scan_value_list(read_table(spark, table_dir, "host_lines"), hot_list).cache()

    def partial(batch: DataFrame) -> DataFrame:
        return profile.hot_rows_by_config(batch, hot)

    run_partial_counts(log_stream(spark, source_path(table_dir, "access_log")), out, partial)
    counts = current_counts(spark, out, ["config_id"], ["rows", "hot_rows"])
    return counts.select("config_id", "rows", "hot_rows", (F.col("hot_rows") / F.col("rows")).alias("hot_share"))


def stream_tag_by_ip_range(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows and distinct source addresses per range label, ranges read once as a static table.

    Partials hold the rows of each address, at most one row per arriving row however many
    ranges there are.  Labels are counted over the union of partials, since distinct
    addresses do not add up across batches.
    """
    out = _out(spark, out_dir, "stream_tag_by_ip_range")
    valid = ranges.valid_ranges(read_table(spark, table_dir, "ip_sections"))
    run_partial_counts(log_stream(spark, source_path(table_dir, "access_log")), out, ranges.address_counts)
    return ranges.count_addresses_by_label(current_counts(spark, out, ["ip"], ["n"]), valid)


def stream_ingest_raw_log(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse arriving raw lines into the typed log and a quarantine, each batch exactly once."""
    out = _out(spark, out_dir, "stream_ingest_raw_log")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = logfiles.parse_log_lines(batch).cache()
        logfiles.typed_log(parsed).write.mode("overwrite").parquet(f"{out}/log/batch={batch_id}")
        logfiles.quarantine(parsed).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        parsed.unpersist()

    stream = raw_stream(spark, source_path(table_dir, "raw_log_lines"))
    query = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out}/_checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{out}/log").select("line_id", *LOG_COLUMNS)


def stream_dedup_log(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each distinct log row once, whenever its copies arrive."""
    out = _out(spark, out_dir, "stream_dedup_log")
    stream = log_stream(spark, source_path(table_dir, "access_log"))
    query = (
        stream.dropDuplicates(LOG_COLUMNS).writeStream.format("parquet").outputMode("append")
        .option("path", f"{out}/rows").option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(LOG_SCHEMA).parquet(f"{out}/rows")


def stream_hourly_counts_late_drop(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, lateness: str = "2 hours"
) -> DataFrame:
    """Rows per UTC hour window, each hour closed once the watermark passes it.

    Rows arriving more than ``lateness`` behind the latest time seen are
    dropped; closed hours are appended once to the output table.
    """
    out = _out(spark, out_dir, "stream_hourly_counts_late_drop")
    stream = log_stream(spark, source_path(table_dir, "access_log")).where(F.col("ts_ms").isNotNull())
    timed = stream.select(F.timestamp_millis("ts_ms").alias("event_time"))
    counts = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "n")
    )
    query = (
        counts.writeStream.format("parquet").outputMode("append")
        .option("path", f"{out}/hours").option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/hours")


def stream_generate_access_log(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, workload_name: str = "mixed",
    rows_per_batch: int = 1000, seed: int = 42, available_now: bool = True,
) -> DataFrame:
    """Generate log rows at ``rows_per_batch`` per micro-batch from a workload's pools.

    Rows are numbered by the rate source; within every block of q rows
    (f = p/q) the first p are hot, so every block holds exactly the
    configured share.  Pools are broadcast static tables.  With
    ``available_now`` one batch is produced (a bounded run); otherwise the
    stream keeps producing every second.
    """
    from skewlog.plans.generation import ALL_DIMENSIONS, _pool_payload, build_value_pools
    from skewlog.plans.settings import load_workload
    from skewlog.functions.calendar import calendar_columns
    from skewlog.operators.generate import piecewise_value
    from skewlog.schema import LOG_DEFAULTS, LOG_TYPES

    out = _out(spark, out_dir, "stream_generate_access_log")
    workload = load_workload(read_table(spark, table_dir, "workload_settings"), workload_name)
    pools = build_value_pools(
        workload, read_table(spark, table_dir, "host_lines"), read_table(spark, table_dir, "iplbs_lines"), seed
    )
    sizes = {(r["dimension"], r["tier"]): r["count"] for r in pools.groupBy("dimension", "tier").count().collect()}
    rows = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    rows = rows.select(F.col("value").alias("row_id"))
    for dim in ALL_DIMENSIONS:
        share = workload.shares[dim]
        is_hot = F.pmod(F.col("row_id"), F.lit(share.denominator)) < F.lit(share.numerator)
        size = F.when(is_hot, F.lit(sizes.get((dim, "hot"), 0))).otherwise(F.lit(sizes.get((dim, "cold"), 0)))
        pool, payload = _pool_payload(pools, dim)
        side = F.broadcast(pool.select(
            F.col("tier").alias(f"_t_{dim}"), F.col("idx").alias(f"_i_{dim}"), *[F.col(c).alias(f"{dim}_{c}") for c in payload]
        ))
        rows = rows.withColumn(f"_t_{dim}", F.when(is_hot, "hot").otherwise("cold")).withColumn(
            f"_i_{dim}", F.floor(uniform(seed, f"draw:{dim}", F.col("row_id")) * size).cast("long")
        ).join(side, [f"_t_{dim}", f"_i_{dim}"], "inner")
    rid = F.col("row_id")
    rows = rows.withColumn("_u_seg", uniform(seed, "seg", rid)).withColumn("_u_pos", uniform(seed, "pos", rid))
    rows = rows.withColumn("ts_ms", piecewise_value(F.col("_u_seg"), F.col("_u_pos"), workload.breakpoints, workload.weights, 0))
    filled: dict[str, Column] = {
        "ts_ms": F.col("ts_ms"), "src_ip": F.col("src_ip"), "dst_ip": F.col("dst_ip"), "domain": F.col("domain_value"),
        "url": F.col("url_value"), "src_province": F.col("src_province"), "src_city": F.col("src_city"),
        **calendar_columns(F.col("ts_ms")),
    }
    cols = [(filled[c] if c in filled else F.lit(LOG_DEFAULTS[c])).cast(LOG_TYPES[c]).alias(c) for c in LOG_COLUMNS]
    log = rows.select("row_id", *cols)
    writer = log.writeStream.format("parquet").option("path", f"{out}/rows").option("checkpointLocation", f"{out}/_checkpoint")
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()
    if available_now:
        query.awaitTermination()
    return spark.read.parquet(f"{out}/rows")


# DuckDB SQL (tables as views) stating the final output of stream_dedup_log.
DISTINCT_LOG_ROWS_SQL = "SELECT DISTINCT " + ", ".join(LOG_COLUMNS) + " FROM access_log"
