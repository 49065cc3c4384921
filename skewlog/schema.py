"""The 21-column access-log record: names, types and defaults."""

from __future__ import annotations

from pyspark.sql import types as T

# (column, Spark type, default used when a record leaves the column unset)
LOG_FIELDS: list[tuple[str, T.DataType, object]] = [
    ("ts_ms", T.LongType(), 0),
    ("config_id", T.IntegerType(), 0),
    ("src_ip", T.LongType(), 0),
    ("src_port", T.IntegerType(), 80),
    ("dst_ip", T.LongType(), 0),
    ("dst_port", T.IntegerType(), 0),
    ("domain", T.StringType(), ""),
    ("url", T.StringType(), ""),
    ("aux_ip", T.LongType(), 0),
    ("aux_port", T.IntegerType(), 0),
    ("aux_text1", T.StringType(), ""),
    ("aux_text2", T.StringType(), ""),
    ("aux_ip2", T.LongType(), 0),
    ("isp", T.StringType(), ""),
    ("src_country", T.StringType(), ""),
    ("src_province", T.StringType(), ""),
    ("src_city", T.StringType(), ""),
    ("src_net", T.StringType(), ""),
    ("year_month", T.StringType(), "2014-09"),
    ("day", T.StringType(), "2014-09-01"),
    ("hour", T.StringType(), "00"),
]

LOG_COLUMNS: list[str] = [name for name, _, _ in LOG_FIELDS]
LOG_TYPES: dict[str, T.DataType] = {name: dtype for name, dtype, _ in LOG_FIELDS}
LOG_DEFAULTS: dict[str, object] = {name: default for name, _, default in LOG_FIELDS}
LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in LOG_FIELDS])

# Text written for a null value in the log's text form; an unset time is 13 zeros.
TEXT_DEFAULTS: dict[str, str] = {
    name: ("0000000000000" if name == "ts_ms" else str(default))
    for name, _, default in LOG_FIELDS
}

INTEGER_COLUMNS = [n for n, t, _ in LOG_FIELDS if isinstance(t, (T.LongType, T.IntegerType))]
TEXT_COLUMNS = [n for n, t, _ in LOG_FIELDS if isinstance(t, T.StringType)]

# The five fields the profiler reads.
PROFILE_FIELDS = ["ts_ms", "src_ip", "dst_ip", "domain", "url"]

# Log dimensions that mix hot and cold pools, with the settings prefix of each.
DIMENSIONS: dict[str, str] = {
    "src": "source_address_iplbs",
    "dst": "destination_address_iplbs",
    "domain": "domain",
    "url": "url",
}
