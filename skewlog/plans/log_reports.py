"""Jobs over the typed access log (table ``access_log`` in a table folder).

Each function reads only the columns it needs (Parquet column pruning), so a
report over two columns never reads the 21-column rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewlog.functions.calendar import DEFAULT_ZONE
from skewlog.operators import approx, distributions, log_cleaning, profile, pseudonymize, traffic
from skewlog.operators.generate import gen_uniform as gen_uniform_rows
from skewlog.operators.sampling import draw_weighted, sample_occurrences
from skewlog.operators.sampling import filter_random as filter_random_rows
from skewlog.plans.settings import load_workload
from skewlog.plans.sql_fragments import day_text, dotted, hour_text, uniform as uniform_sql
from skewlog.plans.sql_fragments import hour_bucket as _hb
from skewlog.schema import LOG_COLUMNS, TEXT_DEFAULTS
from skewlog.session import materialize, scratch_dir
from skewlog.functions.logtext import render_line
from skewlog.sources.logfiles import log_lines, report_lines, write_single_file, write_text
from skewlog.sources.tables import read_table, read_with_occurrence
from skewlog.sources.value_lists import encode_locations, scan_value_list


def _log(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "access_log")


def count_by_value(spark: SparkSession, table_dir: str, column: str = "domain") -> DataFrame:
    """How often each exact value of ``column`` occurs; null is one value."""
    return profile.count_by_value(_log(spark, table_dir), column)


def count_by_ip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per source address, with its dotted form."""
    return profile.count_by_ip(_log(spark, table_dir), "src_ip")


def count_by_hour(spark: SparkSession, table_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rows per calendar hour of ``ts_ms`` in ``zone``."""
    return profile.count_by_hour(_log(spark, table_dir), zone)


def profile_log(spark: SparkSession, table_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The five frequency reports (time, sip, dip, domain, url) in one result."""
    return profile.profile_log(_log(spark, table_dir), zone)


def profile_log_by_config(spark: SparkSession, table_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The five frequency reports computed within each generator configuration."""
    return profile.profile_log(_log(spark, table_dir), zone, by=("config_id",))


def sort_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """The domain report with positions: count descending, then value."""
    return profile.sort_report(profile.count_by_value(_log(spark, table_dir), "domain"))


def sink_report(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the domain report as one file of '(value,count)' lines, most frequent first.

    Returns ``pos, line`` of the written lines.
    """
    ranked = sort_report(spark, table_dir)
    lines = ranked.select("pos", report_lines(ranked, "value", "n").alias("line"))
    path = out_dir or scratch_dir(spark, "sink_report")
    write_single_file(lines.orderBy("pos").select("line"), f"{path.rstrip('/')}/domain")
    return lines


def sink_log_tsv(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every log row as a tab-terminated text line; returns the lines."""
    lines = log_lines(_log(spark, table_dir))
    write_text(lines, out_dir or scratch_dir(spark, "sink_log_tsv"))
    return lines


def write_log_partitioned_by_day(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log as text, one folder per stored ``day``; returns lines per folder.

    Rows with a null day go to Spark's default-partition folder.  A rerun
    replaces the folders.  The counts come from an aggregate over the ``day``
    column alone.
    """
    log = _log(spark, table_dir)
    write_text(log.select(render_line().alias("line"), "day"), out_dir or scratch_dir(spark, "log_by_day"), ["day"])
    return log.groupBy("day").agg(F.count(F.lit(1)).alias("n"))


def project_log_fields(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five fields the profiler uses."""
    return profile.project_log_fields(_log(spark, table_dir))


def project_log_record(spark: SparkSession, table_dir: str) -> DataFrame:
    """The profiler's five fields reshaped into the full record with defaults."""
    return profile.project_log_record(profile.project_log_fields(_log(spark, table_dir)))


def add_calendar_columns(spark: SparkSession, table_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Year-month, day and hour recomputed from ``ts_ms``."""
    return profile.add_calendar_columns(_log(spark, table_dir), zone)


def decode_ip_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Source and destination addresses as dotted text."""
    return profile.decode_ip_columns(_log(spark, table_dir))


def dedup_access_log(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct log rows with their copy counts, written as a Parquet table."""
    deduped = profile.dedup_access_log(_log(spark, table_dir))
    path = out_dir or scratch_dir(spark, "dedup_access_log")
    deduped.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def audit_calendar_columns(spark: SparkSession, table_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Stored day/hour values that disagree with ``ts_ms``, grouped."""
    return profile.audit_calendar_columns(_log(spark, table_dir), zone)


def count_by_province_city(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.count_by_province_city(_log(spark, table_dir))


def count_by_ip_pair(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.count_by_ip_pair(_log(spark, table_dir))


def top_domains_by_hour(spark: SparkSession, table_dir: str, k: int = 10, zone: str = DEFAULT_ZONE) -> DataFrame:
    return profile.top_domains_by_hour(_log(spark, table_dir), k, zone)


def count_distinct_by_dimension(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.count_distinct_by_dimension(_log(spark, table_dir))


def compare_profiles_by_config(spark: SparkSession, table_dir: str, config_a: int = 101, config_b: int = 102) -> DataFrame:
    return profile.compare_profiles_by_config(_log(spark, table_dir), config_a, config_b)


def derive_hot_tier_from_log(
    spark: SparkSession, table_dir: str, share: str = "0.9", out_dir: str | None = None
) -> DataFrame:
    """Top domains covering ``share`` of rows, also written one per line as a hot value list."""
    tier = profile.derive_hot_tier_from_log(_log(spark, table_dir), share)
    path = out_dir or scratch_dir(spark, "hot_tier")
    write_single_file(tier.orderBy("rank").select(F.col("domain").alias("line")), path)
    return tier


def hot_share_by_config(spark: SparkSession, table_dir: str, hot_list: str = "domain_h") -> DataFrame:
    """Share of rows per configuration whose domain is a line of the hot domain list."""
    hot = scan_value_list(read_table(spark, table_dir, "host_lines"), hot_list)
    return profile.hot_share_by_config(_log(spark, table_dir), hot)


def segment_share_by_config(spark: SparkSession, table_dir: str, workload: str = "nightly") -> DataFrame:
    """How timestamps fall into a stored workload's time segments, per configuration."""
    breakpoints = load_workload(read_table(spark, table_dir, "workload_settings"), workload).breakpoints
    return profile.segment_share_by_config(_log(spark, table_dir), breakpoints)


def gen_uniform(spark: SparkSession, table_dir: str, seed: int = 42) -> DataFrame:
    """One uniform draw per log row (``n`` = the log's row count)."""
    n = _log(spark, table_dir).count()
    return gen_uniform_rows(spark, n, seed)


def filter_random(spark: SparkSession, table_dir: str, probability: float = 0.1, seed: int = 42) -> DataFrame:
    """Each log row occurrence kept with ``probability``, reproducibly."""
    log = read_with_occurrence(spark, table_dir, "access_log")
    return filter_random_rows(log, probability, seed, ["_file", "_row"]).select(*LOG_COLUMNS)


def sample_access_log(spark: SparkSession, table_dir: str, k: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(k, n)`` log row occurrences, uniformly without replacement."""
    log = read_with_occurrence(spark, table_dir, "access_log")
    return sample_occurrences(log, k, seed, ["_file", "_row"]).select(*LOG_COLUMNS)


def approx_distinct_by_dimension(spark: SparkSession, table_dir: str) -> DataFrame:
    return approx.approx_distinct_by_dimension(_log(spark, table_dir))


def approx_top_domains(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    top = approx.approx_top_values(_log(spark, table_dir).select(F.col("domain").alias("value")), k)
    return top.withColumnRenamed("value", "domain")


def sessionize_access_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """Visits of each source address, 30 minutes without a request ending one."""
    return traffic.sessionize(_log(spark, table_dir))


def count_traffic_between_provinces(spark: SparkSession, table_dir: str) -> DataFrame:
    """Log rows per source and destination province, the latter looked up in the location lines."""
    locations = encode_locations(read_table(spark, table_dir, "iplbs_lines"))
    return traffic.count_between_provinces(_log(spark, table_dir), locations)


def balance_log_by_domain(spark: SparkSession, table_dir: str, k: int = 100, seed: int = 42) -> DataFrame:
    """The log with frequent domains thinned out to about ``k`` rows, to compare with the skewed one."""
    log = read_with_occurrence(spark, table_dir, "access_log")
    return traffic.balance_by_domain(log, k, seed, ["_file", "_row"]).select(*LOG_COLUMNS, "weight")


def pseudonymize_access_log(spark: SparkSession, table_dir: str, secret: str = "42") -> DataFrame:
    """The log with stand-ins for its addresses, domains and URLs, so that it can be shared."""
    return pseudonymize.pseudonymize_access_log(_log(spark, table_dir), secret)


def clean_access_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """The log without repeats and faults, written as a table."""
    locations = encode_locations(read_table(spark, table_dir, "iplbs_lines"))
    return materialize(log_cleaning.clean_access_log(_log(spark, table_dir), locations), "clean_access_log")


def fit_time_segments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per configuration, the time segments and weights that best describe when requests came."""
    return distributions.fit_time_segments(_log(spark, table_dir))


def measure_skew(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per configuration and dimension, the exponent of the Zipf law that fits its values best."""
    return distributions.measure_skew(_log(spark, table_dir))


def draw_test_urls(spark: SparkSession, table_dir: str, k: int = 100, seed: int = 42) -> DataFrame:
    """Distinct URLs of the log for a load test, busy ones being likelier: ``url, n``."""
    counts = _log(spark, table_dir).where("url != ''").groupBy("url").agg(F.count("*").alias("n"))
    return draw_weighted(counts, k, seed, "url", "n")


APPROX_PROBABILITIES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_ts_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    return approx.approx_ts_quantiles(_log(spark, table_dir), APPROX_PROBABILITIES)


def fit_workload_from_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """Generator settings per configuration that would reproduce the observed log."""
    from skewlog.operators.fitting import fit_workload_from_log as fit

    return fit(_log(spark, table_dir))


# DuckDB SQL (tables as views) stating what the jobs above return.

_LOG_COLS = ", ".join(LOG_COLUMNS)

SESSIONIZE_ACCESS_LOG_SQL = """
WITH gaps AS (
  SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY src_ip ORDER BY ts_ms) AS gap
  FROM access_log WHERE ts_ms <> 0 AND src_ip <> -1),
visits AS (
  SELECT *, count(*) FILTER (WHERE gap > 1800000) OVER (PARTITION BY src_ip ORDER BY ts_ms) AS visit FROM gaps)
SELECT src_ip, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS n, count(DISTINCT domain) AS domains
FROM visits GROUP BY src_ip, visit"""

COUNT_BY_VALUE_SQL = "SELECT domain AS value, count(*)::BIGINT AS n FROM access_log GROUP BY domain"

COUNT_BY_IP_SQL = f"SELECT src_ip, {dotted('src_ip')} AS ip, count(*)::BIGINT AS n FROM access_log GROUP BY src_ip"

COUNT_BY_HOUR_SQL = (
    f"SELECT {_hb('ts_ms')} AS hour_bucket, count(*)::BIGINT AS n FROM access_log "
    f"WHERE ts_ms IS NOT NULL GROUP BY 1"
)

_PROFILE_ENTRIES = f"""
    SELECT {{by}}'time' AS report, {_hb('ts_ms')} AS key FROM access_log WHERE ts_ms IS NOT NULL
    UNION ALL SELECT {{by}}'sip', {dotted('src_ip')} FROM access_log
    UNION ALL SELECT {{by}}'dip', {dotted('dst_ip')} FROM access_log
    UNION ALL SELECT {{by}}'domain', domain FROM access_log
    UNION ALL SELECT {{by}}'url', url FROM access_log"""

PROFILE_LOG_SQL = (
    "SELECT report, key, count(*)::BIGINT AS n FROM (" + _PROFILE_ENTRIES.format(by="") + ") GROUP BY report, key"
)

PROFILE_LOG_BY_CONFIG_SQL = (
    "SELECT config_id, report, key, count(*)::BIGINT AS n FROM ("
    + _PROFILE_ENTRIES.format(by="config_id, ")
    + ") GROUP BY config_id, report, key"
)

SORT_REPORT_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, value ASC NULLS FIRST))::INTEGER AS pos, value, n
FROM ({COUNT_BY_VALUE_SQL})"""

SINK_REPORT_SQL = f"""
SELECT pos, '(' || coalesce(value, '') || ',' || n::VARCHAR || ')' AS line FROM ({SORT_REPORT_SQL})"""

PROJECT_LOG_FIELDS_SQL = "SELECT ts_ms, src_ip, dst_ip, domain, url FROM access_log"

PROJECT_LOG_RECORD_SQL = """
SELECT ts_ms, 0::INTEGER AS config_id, src_ip, 80::INTEGER AS src_port, dst_ip, 0::INTEGER AS dst_port,
       domain, url, 0::BIGINT AS aux_ip, 0::INTEGER AS aux_port, '' AS aux_text1, '' AS aux_text2,
       0::BIGINT AS aux_ip2, '' AS isp, '' AS src_country, '' AS src_province, '' AS src_city, '' AS src_net,
       '2014-09' AS year_month, '2014-09-01' AS day, '00' AS hour
FROM access_log"""

ADD_CALENDAR_COLUMNS_SQL = f"""
SELECT ts_ms, substr({day_text('ts_ms')}, 1, 7) AS year_month, {day_text('ts_ms')} AS day, {hour_text('ts_ms')} AS hour
FROM access_log"""

DECODE_IP_COLUMNS_SQL = (
    f"SELECT src_ip, {dotted('src_ip')} AS src_text, dst_ip, {dotted('dst_ip')} AS dst_text FROM access_log"
)

DEDUP_ACCESS_LOG_SQL = f"SELECT {_LOG_COLS}, count(*)::BIGINT AS copies FROM access_log GROUP BY ALL"

AUDIT_CALENDAR_COLUMNS_SQL = f"""
SELECT day, hour, true_day, true_hour, count(*)::BIGINT AS n FROM (
  SELECT day, hour, {day_text('ts_ms')} AS true_day, {hour_text('ts_ms')} AS true_hour
  FROM access_log WHERE ts_ms IS NOT NULL)
WHERE day IS DISTINCT FROM true_day OR hour IS DISTINCT FROM true_hour
GROUP BY ALL"""

COUNT_BY_PROVINCE_CITY_SQL = (
    "SELECT src_province, src_city, count(*)::BIGINT AS n FROM access_log GROUP BY src_province, src_city"
)

COUNT_BY_IP_PAIR_SQL = f"""
SELECT src_ip, dst_ip, {dotted('src_ip')} AS src_text, {dotted('dst_ip')} AS dst_text, count(*)::BIGINT AS n
FROM access_log GROUP BY src_ip, dst_ip"""

TOP_DOMAINS_BY_HOUR_SQL = f"""
SELECT hour_bucket, rank, domain, n FROM (
  SELECT hour_bucket, domain, n,
         (row_number() OVER (PARTITION BY hour_bucket ORDER BY n DESC, domain))::INTEGER AS rank
  FROM (SELECT {_hb('ts_ms')} AS hour_bucket, domain, count(*)::BIGINT AS n FROM access_log
        WHERE ts_ms IS NOT NULL AND domain IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10"""

_DIMENSION_VALUES = """
  SELECT config_id, 'src_ip' AS dimension, src_ip::VARCHAR AS value FROM access_log
  UNION ALL SELECT config_id, 'dst_ip', dst_ip::VARCHAR FROM access_log
  UNION ALL SELECT config_id, 'domain', domain FROM access_log
  UNION ALL SELECT config_id, 'url', url FROM access_log"""

COUNT_DISTINCT_BY_DIMENSION_SQL = f"""
SELECT config_id, dimension, count(DISTINCT value)::BIGINT AS n_distinct FROM ({_DIMENSION_VALUES}) GROUP BY ALL
UNION ALL
SELECT NULL::INTEGER, dimension, count(DISTINCT value)::BIGINT FROM ({_DIMENSION_VALUES}) GROUP BY dimension"""

COMPARE_PROFILES_BY_CONFIG_SQL = """
WITH c AS (
  SELECT domain, count(*) FILTER (WHERE config_id = 101)::BIGINT AS n_a,
         count(*) FILTER (WHERE config_id = 102)::BIGINT AS n_b
  FROM access_log WHERE config_id IN (101, 102) AND domain IS NOT NULL GROUP BY domain),
t AS (SELECT sum(n_a)::DOUBLE AS t_a, sum(n_b)::DOUBLE AS t_b FROM c)
SELECT domain, n_a, n_b, n_a / t_a AS share_a, n_b / t_b AS share_b, n_a / t_a - n_b / t_b AS diff FROM c, t"""

DERIVE_HOT_TIER_FROM_LOG_SQL = """
WITH c AS (SELECT domain, count(*)::BIGINT AS n FROM access_log WHERE domain IS NOT NULL GROUP BY domain),
r AS (SELECT domain, n, row_number() OVER (ORDER BY n DESC, domain) AS rank,
             sum(n) OVER (ORDER BY n DESC, domain ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(n) OVER () AS total FROM c)
SELECT rank::INTEGER AS rank, domain, n, cum / total AS cum_share FROM r WHERE (cum - n) * 10 < 9 * total"""

HOT_SHARE_BY_CONFIG_SQL = """
WITH hot AS (SELECT DISTINCT line FROM host_lines WHERE list_name = 'domain_h')
SELECT config_id, count(*)::BIGINT AS rows, count(hot.line)::BIGINT AS hot_rows,
       count(hot.line) / count(*) AS hot_share
FROM access_log LEFT JOIN hot ON access_log.domain = hot.line GROUP BY config_id"""

SINK_LOG_TSV_SQL = "SELECT " + " || ".join(
    f"coalesce({c}::VARCHAR, '{TEXT_DEFAULTS[c]}') || chr(9)" for c in LOG_COLUMNS
) + " AS line FROM access_log"

WRITE_LOG_PARTITIONED_BY_DAY_SQL = "SELECT day, count(*)::BIGINT AS n FROM access_log GROUP BY day"

GEN_UNIFORM_SQL = (
    f"SELECT range AS row_id, {uniform_sql(42, 'uniform', 'range')} AS u FROM range((SELECT count(*) FROM access_log))"
)
