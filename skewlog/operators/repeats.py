"""Repeated rows and small join sides, without moving whole tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlog.session import materialize

# Tables of at most this many rows are sent to every executor.
BROADCAST_ROWS = 2_000_000


def small_side(table: DataFrame, name: str, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table``, computed once, and broadcast to joins if it has at most ``broadcast_rows`` rows."""
    kept = materialize(table, name)
    return F.broadcast(kept) if kept.count() <= broadcast_rows else kept


def count_copies(rows: DataFrame, broadcast_rows: int = BROADCAST_ROWS, hashed_columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct row, nulls equal, with ``copies``.

    Hashes of all rows are counted first.  A row whose hash occurs once has no copy and
    stays where it is; only the others are grouped by all their columns, so equal hashes
    of different rows do no harm.  With too many repeated hashes all rows are grouped.
    ``hashed_columns`` may leave out columns that hardly ever differ alone; these are then
    not computed to find the copies.
    """
    columns = rows.columns
    hashed = rows.withColumn("_hash", F.xxhash64(*(hashed_columns or columns)))
    repeated = hashed.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1").select("_hash")
    repeated = materialize(repeated, "repeated_hashes")
    copies = F.count("*").alias("copies")
    if repeated.count() > broadcast_rows:
        return rows.groupBy(*columns).agg(copies)
    single = hashed.join(F.broadcast(repeated), "_hash", "left_anti").select(*columns, F.lit(1).cast("long").alias("copies"))
    return single.unionAll(hashed.join(F.broadcast(repeated), "_hash", "left_semi").groupBy(*columns).agg(copies))
