"""Reproducible random draws as pure functions of (seed, tag, key).

``rand(seed)`` depends on how rows are split into partitions, so a rerun on a
different cluster would give other rows.  Here every draw is derived from the
MD5 digest of ``"seed:tag:key"``: the first 13 hex digits give a 52-bit integer,
and dividing by 2**52 gives a uniform double in [0, 1) that is exact.  A
separate tag per use keeps draws independent, and any engine with MD5 can
reproduce them (the same formula in SQL is ``hash52_sql``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(1 << 52)


def hash52(seed: int, tag: str, *keys: Column) -> Column:
    """52-bit non-negative integer drawn from ``(seed, tag, *keys)``.

    Keys must be non-null integers or strings (``concat_ws`` skips nulls).
    """
    text = F.concat_ws(":", F.lit(str(int(seed))), F.lit(tag), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")


def uniform(seed: int, tag: str, *keys: Column) -> Column:
    """Uniform double in [0, 1) drawn from ``(seed, tag, *keys)``."""
    return hash52(seed, tag, *keys) / F.lit(TWO_POW_52)


def uniform_index(seed: int, tag: str, size: Column | int, *keys: Column) -> Column:
    """Uniform integer in [0, size) drawn from ``(seed, tag, *keys)``."""
    size_col = size if isinstance(size, Column) else F.lit(int(size))
    return F.floor(uniform(seed, tag, *keys) * size_col).cast("long")


def hash52_sql(seed: int, tag: str, *key_sql: str) -> str:
    """The same 52-bit draw as a DuckDB expression over SQL key expressions."""
    keys = ", ".join(key_sql)
    return f"('0x' || substr(md5(concat_ws(':', '{int(seed)}', '{tag}', {keys})), 1, 13))::BIGINT"
