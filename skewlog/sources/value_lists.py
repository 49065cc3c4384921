"""Value lists (one value per line) and IP location lines ('ip province city')."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlog.functions.ipv4 import ip_to_long


def scan_value_list(lines: DataFrame, list_name: str) -> DataFrame:
    """Lines of one list exactly as stored: ``line_id, value``.

    Nothing is trimmed or removed; empty lines, white space and repeats stay.
    """
    return lines.where(F.col("list_name") == F.lit(list_name)).select("line_id", F.col("line").alias("value"))


def eligible_lines(lines: DataFrame, list_name: str) -> DataFrame:
    """Lines of one list that can be pool values: every non-empty line."""
    return scan_value_list(lines, list_name).where(F.col("value") != F.lit(""))


def scan_ip_locations(lines: DataFrame) -> DataFrame:
    """Split location lines on single spaces: ``line_id, list_name, ip, province, city``.

    Empty lines are skipped.  Doubled or leading spaces give empty tokens, a
    missing token is '', and tokens after the third are ignored.
    """
    tokens = F.split(F.col("line"), " ", -1)
    return lines.where(F.col("line") != F.lit("")).select(
        "line_id",
        "list_name",
        *[F.coalesce(F.get(tokens, i), F.lit("")).alias(n) for i, n in enumerate(("ip", "province", "city"))],
    )


def encode_locations(lines: DataFrame) -> DataFrame:
    """``scan_ip_locations`` with the address encoded: adds ``ip_num``."""
    return scan_ip_locations(lines).withColumn("ip_num", ip_to_long("ip"))
