"""Turn the dirty access log into a clean one for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlog.functions.calendar import calendar_columns
from skewlog.operators.list_cleaning import clean_domain
from skewlog.operators.repeats import BROADCAST_ROWS, count_copies, small_side
from skewlog.schema import LOG_COLUMNS
from skewlog.session import materialize

# Columns that follow from the time and the source address of a clean row.
DERIVED = ("src_province", "src_city", "year_month", "day", "hour")


def usual_places(locations: DataFrame) -> DataFrame:
    """``ip_num, province, city``: the place on most lines of each address, the smallest of equals.

    ``locations`` has ``ip_num, province, city`` per line; malformed addresses and lines
    without a province are left out.
    """
    listed = locations.where("ip_num != -1 and province != ''").groupBy("ip_num", "province", "city").agg(F.count("*").alias("lines"))
    best = F.min_by(F.struct("province", "city"), F.struct(-F.col("lines"), "province", "city"))
    return listed.groupBy("ip_num").agg(best.alias("place")).select("ip_num", "place.*")


def clean_access_log(log: DataFrame, locations: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Each request once, with unset values null, plain domains, right calendar columns and known places.

    Time 0 and address -1 become null.  A missing source province takes the usual place
    of the address, with its city.  Cleaning a clean log changes nothing.  Only rows that
    lack a place look one up, and no step gathers all rows of an address.
    """
    known = lambda c: F.when(F.col(c) != -1, F.col(c))
    cleaned = {
        "ts_ms": F.when(F.col("ts_ms") != 0, F.col("ts_ms")),
        "src_ip": known("src_ip"),
        "dst_ip": known("dst_ip"),
        "domain": clean_domain(F.col("domain")),
    }
    plain = log.select(*[cleaned[c].alias(c) if c in cleaned else c for c in LOG_COLUMNS]).withColumns(calendar_columns("ts_ms"))
    lacking = (F.coalesce("src_province", F.lit("")) == "") & F.col("src_ip").isNotNull()
    wanted = plain.where(lacking).select(F.col("src_ip").alias("ip_num")).distinct()
    places = small_side(usual_places(locations).join(wanted, "ip_num"), "missing_places", broadcast_rows)
    known_place = F.col("ip_num").isNotNull()
    filled = {
        "src_province": F.when(known_place, F.col("province")).otherwise(F.col("src_province")),
        "src_city": F.when(known_place, F.col("city")).otherwise(F.col("src_city")),
    }

    def fill(rows: DataFrame) -> DataFrame:
        placed = rows.join(places, F.when(lacking, F.col("src_ip")) == F.col("ip_num"), "left")
        return placed.select(*[filled[c].alias(c) if c in filled else c for c in LOG_COLUMNS])

    if places.count() <= broadcast_rows:
        whole = fill(plain)
    else:  # The join moves rows, so those with a place stay out of it.
        whole = materialize(plain.where(~lacking).select(*LOG_COLUMNS).unionAll(fill(plain.where(lacking))), "cleaned_rows")
    return count_copies(whole, broadcast_rows, [c for c in LOG_COLUMNS if c not in DERIVED]).drop("copies")
