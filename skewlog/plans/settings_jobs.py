"""Jobs over stored generator workloads (table ``workload_settings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skewlog.plans import settings
from skewlog.sources.tables import read_table


def validate_workload_settings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every workload with ``valid`` and the names of its wrong or missing settings."""
    return settings.validate_workload_settings(read_table(spark, table_dir, "workload_settings"))


def resolve_workload_settings(spark: SparkSession, table_dir: str) -> DataFrame:
    """One typed row of generator arguments per valid workload."""
    return settings.resolve_workload_settings(read_table(spark, table_dir, "workload_settings"))


# DuckDB SQL (tables as views) stating what the jobs above return.
_DIMS = ["source_address_iplbs", "destination_address_iplbs", "domain", "url"]
_NAMES = ["count", "slices", "accuracy", "discontinuity.point", "distribution", "output.path"] + [
    n for d in _DIMS for n in (f"{d}.factor", f"input.{d}_h.file", f"input.{d}_l.file")
]
_DECIMAL = r"([0-9]+\.?[0-9]*|\.[0-9]+)"


def _col(name: str) -> str:
    return '"' + name + '"'


_LATEST = """
  SELECT workload, name, arg_max(value, setting_id) AS value FROM (
    SELECT workload, setting_id, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name,
           regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS value FROM workload_settings)
  GROUP BY workload, name"""

_WIDE = "SELECT workload, " + ", ".join(
    f"max(value) FILTER (WHERE name = '{n}') AS {_col(n)}" for n in _NAMES
) + f" FROM ({_LATEST}) GROUP BY workload"

_LISTS = f"""
  SELECT *, list_transform(string_split("discontinuity.point", ','), lambda x: trim(x)) AS pts,
            list_transform(string_split("distribution", ','), lambda x: trim(x)) AS wts
  FROM ({_WIDE})"""

_POINTS_PARSE = "list_bool_and(list_transform(pts, lambda x: regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))"
_CHECKS = [
    ("count", "NOT coalesce(regexp_full_match(\"count\", '[0-9]+') AND TRY_CAST(\"count\" AS BIGINT) IS NOT NULL, false)"),
    ("slices", "slices IS NOT NULL AND NOT coalesce(regexp_full_match(slices, '[0-9]+') AND TRY_CAST(slices AS INTEGER) >= 1, false)"),
    ("accuracy", "accuracy IS NOT NULL AND NOT coalesce(regexp_full_match(accuracy, '[0-9]+') AND TRY_CAST(accuracy AS INTEGER) >= 0, false)"),
    ("discontinuity.point", f"""NOT coalesce("discontinuity.point" IS NOT NULL AND len(pts) >= 2 AND {_POINTS_PARSE}
        AND list_bool_and(list_transform(range(2, len(pts) + 1), lambda i: TRY_CAST(pts[i] AS BIGINT) > TRY_CAST(pts[i - 1] AS BIGINT))), false)"""),
    ("distribution", f"""NOT coalesce("distribution" IS NOT NULL
        AND list_bool_and(list_transform(wts, lambda x: regexp_full_match(x, '{_DECIMAL}')))
        AND list_sum(list_transform(wts, lambda x: TRY_CAST(x AS DOUBLE))) > 0
        AND (NOT coalesce("discontinuity.point" IS NOT NULL AND {_POINTS_PARSE}, false) OR len(wts) = len(pts) - 1), false)"""),
]
for _d in _DIMS:
    _f = _col(f"{_d}.factor")
    _CHECKS.append((f"{_d}.factor", f"NOT coalesce(regexp_full_match({_f}, '{_DECIMAL}') AND TRY_CAST({_f} AS DOUBLE) BETWEEN 0 AND 1, false)"))
    for _t in ("h", "l"):
        _n = f"input.{_d}_{_t}.file"
        _CHECKS.append((_n, f"coalesce({_col(_n)}, '') = ''"))

_ERRORS = "list_sort(list_distinct(list_filter([" + ", ".join(
    f"CASE WHEN {cond} THEN '{name}' END" for name, cond in _CHECKS
) + "], lambda x: x IS NOT NULL)))"

VALIDATE_WORKLOAD_SETTINGS_SQL = f"""
SELECT workload, len(errors) = 0 AS valid, errors FROM (SELECT workload, {_ERRORS} AS errors FROM ({_LISTS}))"""

_SHORT = {"src": "source_address_iplbs", "dst": "destination_address_iplbs", "domain": "domain", "url": "url"}

RESOLVE_WORKLOAD_SETTINGS_SQL = f"""
SELECT workload, "count"::BIGINT AS rows, coalesce(TRY_CAST(slices AS INTEGER), 1) AS partitions,
  coalesce(TRY_CAST(accuracy AS INTEGER), 0) AS scale,
  list_transform(pts, lambda x: x::BIGINT) AS breakpoints,
  list_transform(wts, lambda x: x::DOUBLE / list_sum(list_transform(wts, lambda y: y::DOUBLE))) AS weights, """ + ", ".join(
    f"{_col(p + '.factor')}::DOUBLE AS {d}_share" for d, p in _SHORT.items()
) + ", " + ", ".join(
    f"string_split({_col(f'input.{p}_{t}.file')}, '/')[-1] AS {d}_{tier}_list"
    for d, p in _SHORT.items() for t, tier in (("h", "hot"), ("l", "cold"))
) + f" FROM ({_LISTS}) WHERE len({_ERRORS}) = 0"
