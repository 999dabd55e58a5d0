"""Jobs over connector options, core sources and the sync job queue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.operators import canonical as can
from vitalflow.operators import governance as gov
from vitalflow.plans.storage import write_table
from vitalflow.session import table_path
from vitalflow.sources.tables import read_table

DEFAULT_AS_OF_DATE = "2026-04-30"
DEFAULT_DUE_AS_OF = "2026-05-01 00:00:00+00:00"
MAX_HISTORY = 200


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def config_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    return gov.resolve_config(_t(spark, data_dir, "connector_option"))


def metric_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return gov.metric_allowlist(_t(spark, data_dir, "connector_option"))


def fetch_plan(spark: SparkSession, data_dir: str, as_of_date: str = DEFAULT_AS_OF_DATE) -> DataFrame:
    return gov.fetch_plan(_t(spark, data_dir, "core_source"), _t(spark, data_dir, "connector_option"), as_of_date)


def fetch_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches to repeat, as their latest attempt failed."""
    return gov.fetch_retries(_t(spark, data_dir, "fetch_outcome"), _t(spark, data_dir, "sync_job"))


def connector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return gov.connector_health(_t(spark, data_dir, "sync_job"), gov.systems_frame(spark))


def system_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return gov.system_board(spark, _t(spark, data_dir, "connector_option"), _t(spark, data_dir, "core_source"),
                            _t(spark, data_dir, "sync_job"))


def latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = _t(spark, data_dir, "sync_job").select("system_code", "connector_code", "job_id", "job_type",
                                                   "status", "triggered_at", "finished_at")
    return gov.latest_job(jobs, ["system_code", "connector_code"]).select(
        "system_code", "connector_code", "job_id", "job_type", "status", "triggered_at", "finished_at")


def job_history(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    if not isinstance(limit, int) or not 1 <= limit <= MAX_HISTORY:
        raise ValueError(f"limit must be an integer in 1..{MAX_HISTORY}")
    top = gov.top_jobs_per_system(_t(spark, data_dir, "sync_job"), limit)
    return top.select("system_code", F.col("rank").cast("int").alias("rank"), "job_id", "connector_code",
                      "job_type", "status", "triggered_at", "started_at", "finished_at", "error_message",
                      F.floor((F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1_000_000)
                      .cast("bigint").alias("duration_seconds"))


def due_for_sync(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_DUE_AS_OF) -> DataFrame:
    return gov.due_for_sync(_t(spark, data_dir, "core_source"), _t(spark, data_dir, "connector_option"),
                            _t(spark, data_dir, "sync_job"), as_of)


def next_queued_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gov.next_queued_job(_t(spark, data_dir, "sync_job"))


def backfill_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    return gov.backfill_admission(_t(spark, data_dir, "sync_job"), _t(spark, data_dir, "core_source"),
                                  _t(spark, data_dir, "connector_option"))


def backfill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return gov.backfill_dates(_t(spark, data_dir, "sync_job"))


def disable_cascade(spark: SparkSession, data_dir: str, system_code: str = "health",
                    connector_code: str = "wearable_sync") -> DataFrame:
    """Disable a connector, clear core sources using it, write both tables."""
    options, sources = gov.disable_connector(_t(spark, data_dir, "connector_option"),
                                             _t(spark, data_dir, "core_source"), system_code, connector_code)
    options = write_table(options, table_path(spark, "app", "connector_option"))
    sources = write_table(sources, table_path(spark, "app", "core_source"))
    flags = gov.distinct_options(options).select("system_code", "connector_code", F.col("enabled").alias("connector_enabled"))
    return (sources.join(flags, ["system_code", "connector_code"], "left")
            .select("system_code", "connector_code", "auto_sync_enabled", "auto_sync_interval_minutes",
                    "connector_enabled"))


def core_source_upsert(spark: SparkSession, core_source: DataFrame, requests: DataFrame,
                       connector_option: DataFrame) -> DataFrame:
    """Apply core-source requests, write the core source table and the rejected requests."""
    result, rejected = gov.upsert_core_source(core_source, requests, connector_option)
    write_table(rejected, table_path(spark, "app", "rejected_core_source_requests"))
    written = write_table(result, table_path(spark, "app", "core_source_upserted"))
    return written.select("system_code", "connector_code", "auto_sync_enabled", "auto_sync_interval_minutes")


def sync_policy(spark: SparkSession, core_source: DataFrame, updates: DataFrame) -> DataFrame:
    return gov.apply_policy_updates(core_source, updates)


def seed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert absent seed grants; writes the seeded role_permission table."""
    seeded = gov.seed_grants(_t(spark, data_dir, "role_permission"))
    written = write_table(seeded, table_path(spark, "app", "role_permission"))
    return written.select("role_code", "permission_code", "inserted")


# DuckDB statements of the same results, over views named after the tables.
CONNECTOR_HEALTH_SQL = """
WITH systems(system_code) AS (VALUES ('health'), ('time'), ('income'), ('finance'), ('ability'),
                                     ('relationship'), ('life'), ('security')),
runs AS (SELECT * FROM sync_job WHERE status IN ('success', 'failed') AND finished_at IS NOT NULL),
agg AS (SELECT system_code, max(finished_at) AS last_run_at,
               arg_max(status, (finished_at, job_id)) AS last_status,
               count(*) FILTER (WHERE status = 'success') AS success_count,
               count(*) FILTER (WHERE status = 'failed') AS failure_count
        FROM runs GROUP BY system_code)
SELECT s.system_code, a.last_run_at, coalesce(a.last_status, 'never') AS last_status,
       coalesce(a.success_count, 0)::BIGINT AS success_count, coalesce(a.failure_count, 0)::BIGINT AS failure_count
FROM systems s LEFT JOIN agg a USING (system_code)
"""

LATEST_JOB_SQL = """
SELECT system_code, connector_code, job_id, job_type, status, triggered_at, finished_at
FROM (SELECT *, row_number() OVER (PARTITION BY system_code, connector_code
                                   ORDER BY triggered_at DESC NULLS LAST, job_id DESC) AS rn FROM sync_job)
WHERE rn = 1
"""

NEXT_QUEUED_JOB_SQL = """
SELECT system_code, connector_code, job_id, job_type, triggered_at, queued_count
FROM (SELECT *, row_number() OVER (PARTITION BY system_code, connector_code ORDER BY triggered_at, job_id) AS rn,
             count(*) OVER (PARTITION BY system_code, connector_code) AS queued_count
      FROM sync_job WHERE status = 'queued')
WHERE rn = 1
"""

BACKFILL_DATES_SQL = """
WITH b AS (SELECT job_id, system_code,
                  CAST(backfill_start_at AT TIME ZONE 'Asia/Shanghai' AS DATE) AS s,
                  CAST(backfill_end_at AT TIME ZONE 'Asia/Shanghai' AS DATE) AS e
           FROM sync_job
           WHERE job_type = 'backfill_once' AND backfill_start_at IS NOT NULL AND backfill_end_at IS NOT NULL)
SELECT job_id, system_code, CAST(d AS DATE) AS fetch_date
FROM b, LATERAL generate_series(s, e, INTERVAL 1 DAY) AS g(d)
WHERE s <= e
"""


def cycle_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sends and fetch outcomes of each health sync run, and the run status they imply."""
    stats = gov.cycle_stats(_t(spark, data_dir, "sync_job"), _t(spark, data_dir, "request_audit"))
    return gov.with_fetch_outcomes(stats, _t(spark, data_dir, "fetch_outcome"))


def backfill_gap_plan(spark: SparkSession, data_dir: str, as_of_date: str = "2026-04-30") -> DataFrame:
    """Backfill ranges for the dates on which an account has no stored health data."""
    events = can.canonical_events(_t(spark, data_dir, "raw_event"))
    return gov.backfill_gaps(events, dt.date.fromisoformat(as_of_date))


JOB_HISTORY_SQL = """
SELECT system_code, rank::INTEGER AS rank, job_id, connector_code, job_type, status, triggered_at, started_at,
       finished_at, error_message, floor(epoch(finished_at - started_at))::BIGINT AS duration_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY system_code ORDER BY triggered_at DESC NULLS LAST,
                                   job_id DESC NULLS LAST) AS rank FROM sync_job)
WHERE rank <= 20
"""

BACKFILL_ADMISSION_SQL = """
WITH opts AS (SELECT DISTINCT system_code, connector_code FROM connector_option WHERE enabled),
usable AS (SELECT DISTINCT c.system_code FROM core_source c JOIN opts o USING (system_code, connector_code)
           WHERE c.connector_code IS NOT NULL),
running AS (SELECT system_code, min(triggered_at) AS first_running FROM sync_job WHERE status = 'running'
            GROUP BY system_code)
SELECT j.job_id,
       CASE WHEN j.backfill_start_at IS NULL OR j.backfill_end_at IS NULL OR j.backfill_start_at > j.backfill_end_at
                 THEN 'range_invalid'
            WHEN j.backfill_end_at - j.backfill_start_at > INTERVAL 30 DAY THEN 'range_too_long'
            WHEN u.system_code IS NULL THEN 'no_core_source'
            WHEN r.first_running IS NOT NULL AND r.first_running < j.triggered_at THEN 'job_running'
            ELSE 'admitted' END AS verdict
FROM sync_job j LEFT JOIN usable u USING (system_code) LEFT JOIN running r USING (system_code)
WHERE j.job_type = 'backfill_once'
"""

DUE_FOR_SYNC_SQL = """
WITH opts AS (SELECT DISTINCT system_code, connector_code FROM connector_option WHERE enabled),
pending AS (SELECT DISTINCT system_code FROM sync_job WHERE status IN ('queued', 'running')),
last_auto AS (SELECT system_code, max(triggered_at) AS last_auto FROM sync_job WHERE job_type = 'auto_sync'
              GROUP BY system_code),
x AS (SELECT c.*, o.system_code IS NOT NULL AS enabled, p.system_code IS NOT NULL AS pending, l.last_auto,
             l.last_auto + to_minutes(CAST(greatest(coalesce(c.auto_sync_interval_minutes, 60), 15) AS BIGINT))
                 AS next_due_at
      FROM core_source c LEFT JOIN opts o USING (system_code, connector_code)
      LEFT JOIN pending p USING (system_code) LEFT JOIN last_auto l USING (system_code)),
r AS (SELECT system_code, next_due_at,
             CASE WHEN connector_code IS NULL OR NOT enabled THEN 'no_connector'
                  WHEN NOT coalesce(auto_sync_enabled, false) THEN 'disabled'
                  WHEN pending THEN 'pending'
                  WHEN last_auto IS NULL OR TIMESTAMPTZ '2026-05-01 00:00:00+00' >= next_due_at THEN 'due'
                  ELSE 'not_due' END AS reason
      FROM x)
SELECT system_code, reason, reason = 'due' AS due, next_due_at FROM r
"""

DISABLE_CASCADE_SQL = """
WITH opts AS (SELECT DISTINCT system_code, connector_code,
                     CASE WHEN system_code = 'health' AND connector_code = 'wearable_sync' THEN false ELSE enabled END
                         AS enabled
              FROM connector_option),
hit AS (SELECT *, system_code = 'health' AND coalesce(connector_code = 'wearable_sync', false) AS h FROM core_source),
src AS (SELECT system_code, CASE WHEN h THEN NULL ELSE connector_code END AS connector_code,
               CASE WHEN h THEN false ELSE auto_sync_enabled END AS auto_sync_enabled, auto_sync_interval_minutes
        FROM hit)
SELECT s.system_code, s.connector_code, s.auto_sync_enabled, s.auto_sync_interval_minutes,
       o.enabled AS connector_enabled
FROM src s LEFT JOIN opts o USING (system_code, connector_code)
"""

SEED_UPSERT_SQL = f"""
WITH seeds(role_code, permission_code) AS (VALUES {", ".join(f"('{r}', '{p}')" for r, p in gov.SEED_GRANTS)}),
ex AS (SELECT DISTINCT role_code, permission_code FROM role_permission)
SELECT role_code, permission_code, false AS inserted FROM ex
UNION ALL
SELECT s.role_code, s.permission_code, true AS inserted FROM seeds s ANTI JOIN ex USING (role_code, permission_code)
"""
