"""Collected DuckDB statements of what some queries return (each lives beside its query's code)."""

from vitalflow.plans.access import (BOOTSTRAP_ROLES_SQL, EFFECTIVE_PERMISSIONS_SQL, EMAIL_NORMALISE_SQL,
                                    PERMISSION_GATE_SQL, SESSION_REVOKE_SQL, SESSION_STATE_SQL, USERS_WITH_ROLES_SQL)
from vitalflow.plans.governance import (BACKFILL_ADMISSION_SQL, BACKFILL_DATES_SQL, CONNECTOR_HEALTH_SQL,
                                        DISABLE_CASCADE_SQL, DUE_FOR_SYNC_SQL, JOB_HISTORY_SQL, LATEST_JOB_SQL,
                                        NEXT_QUEUED_JOB_SQL, SEED_UPSERT_SQL)
from vitalflow.plans.pipeline import (ACTIVITY_FACT_SQL, ACTIVITY_MEASURES_SQL, CANONICAL_ACTIVITY_SQL,
                                      CANONICAL_METRIC_DAILY_SQL, JSON_FLATTEN_SQL, MART_ACTIVITY_TOPIC_SQL,
                                      MART_DAILY_OVERVIEW_SQL, MART_METRIC_SUMMARY_SQL, METRIC_DAILY_FACT_SQL,
                                      SPECIAL_METRICS_SQL, TOPIC_ROLLUP_SQL)
from vitalflow.plans.reports import (ANNOTATION_ADMIT_SQL, DOMINANT_ACCOUNT_SQL, INGEST_PROFILE_SQL,
                                     INGEST_RECENT_SQL, LATE_ARRIVAL_REPORT_SQL, SIGNAL_FILTER_SQL,
                                     SNAPSHOT_PROFILE_SQL)

ORACLE_SQL = {
    "connector_health": CONNECTOR_HEALTH_SQL,
    "latest_job": LATEST_JOB_SQL,
    "next_queued_job": NEXT_QUEUED_JOB_SQL,
    "backfill_dates": BACKFILL_DATES_SQL,
    "job_history": JOB_HISTORY_SQL,
    "bootstrap_roles": BOOTSTRAP_ROLES_SQL,
    "email_normalise": EMAIL_NORMALISE_SQL,
    "session_state": SESSION_STATE_SQL,
    "users_with_roles": USERS_WITH_ROLES_SQL,
    "effective_permissions": EFFECTIVE_PERMISSIONS_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "ingest_recent": INGEST_RECENT_SQL,
    "dominant_account": DOMINANT_ACCOUNT_SQL,
    "ingest_profile": INGEST_PROFILE_SQL,
    "special_metrics": SPECIAL_METRICS_SQL,
    "json_flatten": JSON_FLATTEN_SQL,
    "canonical_metric_daily": CANONICAL_METRIC_DAILY_SQL,
    "metric_daily_fact": METRIC_DAILY_FACT_SQL,
    "mart_metric_summary": MART_METRIC_SUMMARY_SQL,
    "canonical_activity": CANONICAL_ACTIVITY_SQL,
    "activity_measures": ACTIVITY_MEASURES_SQL,
    "activity_fact": ACTIVITY_FACT_SQL,
    "mart_activity_topic": MART_ACTIVITY_TOPIC_SQL,
    "mart_daily_overview": MART_DAILY_OVERVIEW_SQL,
    "topic_rollup": TOPIC_ROLLUP_SQL,
    "annotation_admit": ANNOTATION_ADMIT_SQL,
    "snapshot_profile": SNAPSHOT_PROFILE_SQL,
    "disable_cascade": DISABLE_CASCADE_SQL,
    "seed_upsert": SEED_UPSERT_SQL,
    "backfill_admission": BACKFILL_ADMISSION_SQL,
    "due_for_sync": DUE_FOR_SYNC_SQL,
    "session_revoke": SESSION_REVOKE_SQL,
    "permission_gate": PERMISSION_GATE_SQL,
}
