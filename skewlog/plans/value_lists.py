"""Jobs over value lists (``host_lines``) and IP location lines (``iplbs_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewlog.operators import audits, sampling
from skewlog.operators.generate import gen_piecewise_uniform as piecewise_rows
from skewlog.operators.generate import hot_cold_column, pool_stats
from skewlog.operators.generate import row_range
from skewlog.plans.settings import load_workload
from skewlog.plans.sql_fragments import dotted as _dotted
from skewlog.plans.sql_fragments import encode_ip as _encode
from skewlog.plans.sql_fragments import hash52 as _hash52
from skewlog.session import scratch_dir
from skewlog.sources import value_lists
from skewlog.sources.tables import read_table


def _hosts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "host_lines")


def _locations(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "iplbs_lines")


def scan_value_list(spark: SparkSession, table_dir: str, list_name: str = "domain") -> DataFrame:
    return value_lists.scan_value_list(_hosts(spark, table_dir), list_name)


def scan_ip_locations(spark: SparkSession, table_dir: str) -> DataFrame:
    return value_lists.scan_ip_locations(_locations(spark, table_dir))


def sample_fixed_size(spark: SparkSession, table_dir: str, list_name: str = "domain_h", k: int = 500, seed: int = 42) -> DataFrame:
    return sampling.sample_fixed_size(_hosts(spark, table_dir), list_name, k, seed)


def build_tier_pools(
    spark: SparkSession, table_dir: str, rows: int = 10_000, share: str = "0.07",
    hot_list: str = "domain_h", cold_list: str = "domain_l", seed: int = 42,
) -> DataFrame:
    return sampling.build_tier_pools(_hosts(spark, table_dir), rows, share, hot_list, cold_list, seed)


def gen_hot_cold_column(
    spark: SparkSession, table_dir: str, rows: int = 10_000, share: str = "0.9",
    hot_list: str = "domain_h", cold_list: str = "domain_l", seed: int = 42,
) -> DataFrame:
    """N values with exactly floor(N*f) drawn from the hot pool, the rest from the cold pool."""
    pools = sampling.build_tier_pools(_hosts(spark, table_dir), rows, share, hot_list, cold_list, seed)
    stats = pool_stats(pools, F.length("value"))
    plan = sampling.plan_tiers(rows, share)
    drawn = hot_cold_column(row_range(spark, rows), plan, pools, stats, seed, "column", ["value"])
    return drawn.select("row_id", F.col("_tier_column").alias("tier"), "value")


def gen_piecewise_uniform(
    spark: SparkSession, table_dir: str, workload: str = "smoke", rows: int = 100_000, seed: int = 42
) -> DataFrame:
    """Integers from a stored workload's piecewise-uniform time distribution."""
    w = load_workload(read_table(spark, table_dir, "workload_settings"), workload)
    return piecewise_rows(spark, rows, w.breakpoints, w.weights, seed, scale=0)


def derive_tiers_by_count(
    spark: SparkSession, table_dir: str, base_list: str = "domain", k_hot: int = 10, k_cold: int = 40, seed: int = 42
) -> DataFrame:
    return sampling.derive_tiers_by_count(_hosts(spark, table_dir), base_list, k_hot, k_cold, seed)


def derive_tiers_by_fraction(
    spark: SparkSession, table_dir: str, base_list: str = "url", hot: str = "0.1", cold: str = "0.1", seed: int = 42
) -> DataFrame:
    return sampling.derive_tiers_by_fraction(_hosts(spark, table_dir), base_list, hot, cold, seed)


def take_ordered(spark: SparkSession, table_dir: str, list_name: str = "domain", k: int = 100) -> DataFrame:
    return sampling.take_ordered(_hosts(spark, table_dir), list_name, k)


def union_tiers(spark: SparkSession, table_dir: str, hot_list: str = "domain_h", cold_list: str = "domain_l") -> DataFrame:
    return sampling.union_tiers(_hosts(spark, table_dir), hot_list, cold_list)


def subtract_values(spark: SparkSession, table_dir: str, left: str = "domain_l", right: str = "domain_h") -> DataFrame:
    hosts = _hosts(spark, table_dir)
    return sampling.subtract_values(value_lists.scan_value_list(hosts, left), value_lists.scan_value_list(hosts, right))


def join_by_position(spark: SparkSession, table_dir: str, left: str = "domain", right: str = "url") -> DataFrame:
    return sampling.join_by_position(_hosts(spark, table_dir), left, right)


def number_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Dense 0-based positions of the location lines in ``line_id`` order."""
    return sampling.number_rows(_locations(spark, table_dir).select("line_id"), "line_id")


def encode_ip_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    return audits.encode_ip_column(value_lists.scan_ip_locations(_locations(spark, table_dir)))


def validate_ip_location_lines(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bad location lines with reasons, written as a quarantine table; returns the table."""
    bad = audits.validate_ip_location_lines(_locations(spark, table_dir))
    path = out_dir or scratch_dir(spark, "location_quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ip_location_conflicts(spark: SparkSession, table_dir: str) -> DataFrame:
    return audits.ip_location_conflicts(_locations(spark, table_dir))


def find_tier_overlap(spark: SparkSession, table_dir: str) -> DataFrame:
    hosts, locations = _hosts(spark, table_dir), _locations(spark, table_dir)
    parts = [audits.find_tier_overlap(hosts, d) for d in ("domain", "url")] + [audits.find_tier_overlap(locations, "iplbs")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def audit_value_lists(spark: SparkSession, table_dir: str) -> DataFrame:
    return audits.audit_value_lists(_hosts(spark, table_dir))


# DuckDB SQL (tables as views) stating what the jobs above return.

_TOKENS = """
  SELECT line_id, list_name, line, string_split(line, ' ') AS t FROM iplbs_lines WHERE line <> ''"""

SCAN_VALUE_LIST_SQL = "SELECT line_id, line AS value FROM host_lines WHERE list_name = 'domain'"

SCAN_IP_LOCATIONS_SQL = f"""
SELECT line_id, list_name, coalesce(t[1], '') AS ip, coalesce(t[2], '') AS province, coalesce(t[3], '') AS city
FROM ({_TOKENS})"""

ENCODE_IP_COLUMNS_SQL = f"SELECT line_id, ip AS ip_text, {_encode('ip')} AS ip FROM ({SCAN_IP_LOCATIONS_SQL})"

SAMPLE_FIXED_SIZE_SQL = f"""
SELECT line_id, line AS value FROM host_lines WHERE list_name = 'domain_h' AND line <> ''
ORDER BY {_hash52(42, 'sample', 'line_id')}, line_id LIMIT 500"""


def _pool_sql(list_name: str, k: int, tag: str) -> str:
    return f"""
  SELECT (row_number() OVER (ORDER BY {_hash52(42, tag, 'line_id')}, line_id) - 1)::BIGINT AS idx, line_id, line AS value
  FROM host_lines WHERE list_name = '{list_name}' AND line <> ''
  QUALIFY idx < {k}"""


# N = 10000 and f = 0.07 give q = 100, so 100 hot and 9900 cold entries.
BUILD_TIER_POOLS_SQL = (
    f"SELECT 'hot' AS tier, * FROM ({_pool_sql('domain_h', 100, 'pool:hot')}) "
    f"UNION ALL SELECT 'cold', * FROM ({_pool_sql('domain_l', 9900, 'pool:cold')})"
)

# N = 10000 and f = 0.9 give q = 10: 1000 hot and 9000 cold entries, 9000 hot rows.
GEN_HOT_COLD_COLUMN_SQL = f"""
WITH pools AS (
  SELECT 'hot' AS tier, * FROM ({_pool_sql('domain_h', 1000, 'pool:hot')})
  UNION ALL SELECT 'cold', * FROM ({_pool_sql('domain_l', 9000, 'pool:cold')})),
sizes AS (SELECT tier, count(*) AS size FROM pools GROUP BY tier),
rows AS (SELECT range AS row_id, CASE WHEN range < 9000 THEN 'hot' ELSE 'cold' END AS tier FROM range(10000))
SELECT r.row_id, r.tier, p.value FROM rows r JOIN sizes s USING (tier)
JOIN pools p ON p.tier = r.tier
 AND p.idx = floor(({_hash52(42, 'draw:column', 'r.row_id')})::DOUBLE / 4503599627370496.0 * s.size)::BIGINT"""

DERIVE_TIERS_BY_COUNT_SQL = f"""
SELECT CASE WHEN idx < 10 THEN 'hot' ELSE 'cold' END AS tier, line_id, value FROM ({_pool_sql('domain', 50, 'tiers')})"""

TAKE_ORDERED_SQL = """
SELECT (row_number() OVER (ORDER BY line, line_id))::INTEGER AS pos, line AS value
FROM host_lines WHERE list_name = 'domain' ORDER BY line, line_id LIMIT 100"""

UNION_TIERS_SQL = """
SELECT 'hot' AS tier, line_id, line AS value FROM host_lines WHERE list_name = 'domain_h'
UNION ALL SELECT 'cold', line_id, line FROM host_lines WHERE list_name = 'domain_l'"""

SUBTRACT_VALUES_SQL = """
SELECT line_id, line AS value FROM host_lines l WHERE list_name = 'domain_l'
AND NOT EXISTS (SELECT 1 FROM host_lines r WHERE r.list_name = 'domain_h' AND r.line = l.line)"""

JOIN_BY_POSITION_SQL = """
WITH d AS (SELECT row_number() OVER (ORDER BY line_id) - 1 AS pos, line_id, line FROM host_lines WHERE list_name = 'domain'),
     u AS (SELECT row_number() OVER (ORDER BY line_id) - 1 AS pos, line_id, line FROM host_lines WHERE list_name = 'url')
SELECT d.pos::BIGINT AS pos, d.line_id AS domain_line_id, d.line AS domain, u.line_id AS url_line_id, u.line AS url
FROM d JOIN u USING (pos)"""

NUMBER_ROWS_SQL = "SELECT line_id, (row_number() OVER (ORDER BY line_id) - 1)::BIGINT AS row_id FROM iplbs_lines"

VALIDATE_IP_LOCATION_LINES_SQL = f"""
SELECT line_id, list_name, line, reason FROM (
  SELECT line_id, list_name, line,
    CASE WHEN line = '' THEN 'empty'
         WHEN {_encode("string_split(line, ' ')[1]")} = -1 THEN 'address'
         WHEN len(string_split(line, ' ')) <> 3 OR list_contains(string_split(line, ' '), '') THEN 'tokens' END AS reason
  FROM iplbs_lines)
WHERE reason IS NOT NULL"""

IP_LOCATION_CONFLICTS_SQL = f"""
WITH p AS (SELECT DISTINCT {_encode('ip')} AS ip, province || ' ' || city AS place FROM ({SCAN_IP_LOCATIONS_SQL}))
SELECT ip, {_dotted('ip')} AS ip_text, count(*)::INTEGER AS n_places, list_sort(list(place)) AS places
FROM p WHERE ip IS NOT NULL AND ip <> -1 GROUP BY ip HAVING count(*) >= 2"""


def _overlap_sql(table: str, dim: str) -> str:
    return f"""
  SELECT '{dim}' AS dimension, line AS value,
         count(*) FILTER (WHERE list_name = '{dim}_h')::BIGINT AS n_hot,
         count(*) FILTER (WHERE list_name = '{dim}_l')::BIGINT AS n_cold
  FROM {table} WHERE list_name IN ('{dim}_h', '{dim}_l') AND line <> ''
  GROUP BY line HAVING n_hot > 0 AND n_cold > 0"""


FIND_TIER_OVERLAP_SQL = " UNION ALL ".join(
    [_overlap_sql("host_lines", "domain"), _overlap_sql("host_lines", "url"), _overlap_sql("iplbs_lines", "iplbs")]
)

AUDIT_VALUE_LISTS_SQL = """
WITH f AS (
  SELECT list_name, line,
    length(line) = 0 AS empty,
    length(line) > 0 AND regexp_matches(line, '^\\s|\\s$') AS padded,
    regexp_matches(line, '[\\t\\r\\n]') AS control,
    regexp_matches(line, '\\p{Lu}') AS upper,
    regexp_matches(line, '[^\\x00-\\x7F]') AS non_ascii,
    length(line) > 255 AS long,
    row_number() OVER (PARTITION BY list_name, line ORDER BY line_id) > 1 AS repeated
  FROM host_lines),
u AS (
  UNPIVOT (SELECT list_name, sum(empty::INT) AS empty, sum(padded::INT) AS padded, sum(control::INT) AS control,
                  sum(upper::INT) AS upper, sum(non_ascii::INT) AS non_ascii, sum(long::INT) AS long,
                  sum(repeated::INT) AS repeated FROM f GROUP BY list_name)
  ON empty, padded, control, upper, non_ascii, long, repeated INTO NAME fault VALUE n)
SELECT u.list_name, fault, n::BIGINT AS n, t.lines FROM u
JOIN (SELECT list_name, count(*)::BIGINT AS lines FROM host_lines GROUP BY list_name) t USING (list_name)
WHERE n > 0"""

DERIVE_TIERS_BY_FRACTION_SQL = f"""
WITH e AS (SELECT count(*) AS n FROM host_lines WHERE list_name = 'url' AND line <> ''),
r AS (SELECT (row_number() OVER (ORDER BY {_hash52(42, 'tiers', 'line_id')}, line_id) - 1) AS idx, line_id, line AS value
      FROM host_lines WHERE list_name = 'url' AND line <> '')
SELECT CASE WHEN idx < e.n // 10 THEN 'hot' ELSE 'cold' END AS tier, line_id, value
FROM r, e WHERE idx < e.n // 10 + e.n // 10"""
