"""Daemon log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memoflow.operators import logs
from memoflow.sources.logs import distinct_records, log_quarantine, parse_log
from memoflow.sources.tables import Tables


def parse_daemon_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of every valid log line."""
    return parse_log(Tables(spark, tables_dir).log_lines())


def parse_daemon_log_to(spark: SparkSession, tables_dir: str, quarantine_dir: str) -> DataFrame:
    """:func:`parse_daemon_log`, also writing invalid lines (file, line_no, line) to ``quarantine_dir``."""
    lines = Tables(spark, tables_dir).log_lines()
    log_quarantine(lines).write.mode("append").parquet(quarantine_dir)
    return parse_log(lines)


def log_tail(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` most recent log records."""
    rec = parse_log(Tables(spark, tables_dir).log_lines())
    return logs.log_tail(rec, n).select("file", "line_no", "time", "level", "msg", "phase")


def log_level_filter(spark: SparkSession, tables_dir: str, threshold: str = "warn") -> DataFrame:
    """Records at or above a severity threshold."""
    rec = parse_log(Tables(spark, tables_dir).log_lines())
    return logs.level_filter(rec, threshold).select("file", "line_no", "level")


def _distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(Tables(spark, tables_dir).log_lines())


def phase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phase: runs, failures, longest and mean duration, last run."""
    return logs.phase_summary(_distinct(spark, tables_dir))


def phase_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phase: approximate p50/p90/p99 durations."""
    return logs.phase_duration_quantiles(_distinct(spark, tables_dir))


def error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (phase, error): occurrences, first and last seen."""
    return logs.error_counts(_distinct(spark, tables_dir))


def pass_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daemon pass rebuilt from the log."""
    return logs.pass_outcomes(_distinct(spark, tables_dir)).drop("closing_msg")


def last_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, its latest pass and how it ended."""
    return logs.last_run(_distinct(spark, tables_dir))


# DuckDB SQL stating what the log reports return (used by the tests).
_RFC3339 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})$"


def _str(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN json_extract_string(j, '$.{field}') END"


def _parsed_sql(source: str) -> str:
    return f"""
SELECT file, line_no, CAST(upper(t) AS TIMESTAMPTZ) AS time, lower({_str('level')}) AS level,
       {_str('msg')} AS msg, {_str('phase')} AS phase,
       TRY_CAST(json_extract(j, '$.duration_ms') AS BIGINT) AS duration_ms, {_str('error')} AS error
FROM (SELECT *, {_str('time')} AS t
      FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM {source})
      WHERE json_type(j) = 'OBJECT')
WHERE regexp_matches(t, '{_RFC3339}')
"""


PARSE_DAEMON_LOG_SQL = _parsed_sql("log_lines")

_DISTINCT_LINES = "(SELECT m.file AS file, m.line_no AS line_no, line FROM (SELECT line, min({'file': file, 'line_no': line_no}) AS m FROM log_lines GROUP BY line))"

DISTINCT_RECORDS_SQL = _parsed_sql(_DISTINCT_LINES)

LOG_TAIL_SQL = f"""
SELECT file, line_no, time, level, msg, phase FROM ({PARSE_DAEMON_LOG_SQL})
ORDER BY time DESC, file DESC, line_no DESC LIMIT 50
"""

LOG_LEVEL_FILTER_SQL = f"""
SELECT file, line_no, level FROM ({PARSE_DAEMON_LOG_SQL})
WHERE CASE level WHEN 'debug' THEN 0 WHEN 'info' THEN 1 WHEN 'warn' THEN 2 WHEN 'error' THEN 3 ELSE 1 END >= 2
"""

_PHASE_RECORDS = f"""
SELECT * FROM ({DISTINCT_RECORDS_SQL})
WHERE phase IN ('detect', 'process', 'upload')
  AND (msg = phase || ' phase completed' OR msg = phase || ' phase failed')
"""

PHASE_SUMMARY_SQL = f"""
SELECT phase, count(*) AS runs, count(*) FILTER (WHERE ends_with(msg, 'failed')) AS failures,
       max(duration_ms) AS max_ms, avg(duration_ms) AS mean_ms, max(time) AS last_run
FROM ({_PHASE_RECORDS}) GROUP BY phase
"""

ERROR_COUNTS_SQL = f"""
SELECT phase, error, count(*) AS occurrences, min(time) AS first_seen, max(time) AS last_seen
FROM ({DISTINCT_RECORDS_SQL})
WHERE level = 'error' AND ends_with(msg, ' phase failed') AND error IS NOT NULL
GROUP BY phase, error
"""

_PASSES = f"""
SELECT host, started_at,
       min(time) FILTER (WHERE starts_with(msg, 'daemon pass completed')) AS ended_at,
       count(*) FILTER (WHERE ends_with(msg, ' phase failed')) AS failed_phases,
       arg_min(error, time) FILTER (WHERE starts_with(msg, 'daemon pass completed')) AS first_error,
       arg_min(msg, time) FILTER (WHERE starts_with(msg, 'daemon pass completed')) AS closing_msg
FROM (
  SELECT *, max(CASE WHEN msg = 'starting daemon pass' THEN time END) OVER (
           PARTITION BY host ORDER BY time, CASE WHEN msg = 'starting daemon pass' THEN 0 ELSE 1 END
           ROWS UNBOUNDED PRECEDING) AS started_at
  FROM (SELECT *, split_part(file, '/', 1) AS host FROM ({DISTINCT_RECORDS_SQL})))
WHERE started_at IS NOT NULL
GROUP BY host, started_at
"""

PASS_OUTCOMES_SQL = f"SELECT host, started_at, ended_at, failed_phases, first_error FROM ({_PASSES})"

LAST_RUN_SQL = f"""
SELECT host, p.s AS started_at,
       CASE WHEN p.m IS NULL THEN 'unfinished' WHEN p.m = 'daemon pass completed' THEN 'ok' ELSE 'errors' END AS outcome
FROM (SELECT host, max({{'s': started_at, 'm': closing_msg}}) AS p FROM ({_PASSES}) GROUP BY host)
"""
