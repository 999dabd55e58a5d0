"""Jobs over the account tables: permissions, sessions, rate limits, e-mails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.operators import access as acc
from vitalflow.operators.common import global_position
from vitalflow.plans.storage import write_table
from vitalflow.session import new_run_dir, table_path
from vitalflow.sources.tables import read_table

DEFAULT_AS_OF = "2026-03-01 00:00:00+00:00"
DEFAULT_PERMISSION = "health.domain.read"


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def effective_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.effective_permissions(_t(spark, data_dir, "user_account"), _t(spark, data_dir, "user_role"),
                                     _t(spark, data_dir, "role_permission"))


def users_with_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Administration list, oldest account first, with a distributed 1-based position."""
    users = acc.users_with_roles(_t(spark, data_dir, "user_account"), _t(spark, data_dir, "user_role"))
    ranked = global_position(users, [F.col("created_at").asc_nulls_last(), F.col("user_id").asc_nulls_last()],
                             new_run_dir(spark, "users_with_roles"))
    return ranked.select("position", "user_id", "email", "status", "created_at", "roles")


def bootstrap_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.bootstrap_roles(_t(spark, data_dir, "user_account"))


def session_state(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return acc.session_state(_t(spark, data_dir, "user_session"), _t(spark, data_dir, "user_account"), as_of)


def permission_gate(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                    permission: str = DEFAULT_PERMISSION) -> DataFrame:
    states = session_state(spark, data_dir, as_of)
    return acc.permission_gate(states, effective_permissions(spark, data_dir), permission)


def session_revoke(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revoke open sessions of disabled users; writes the updated session table."""
    updated = acc.session_revoke(_t(spark, data_dir, "user_session"), _t(spark, data_dir, "user_account"), as_of)
    written = write_table(updated, table_path(spark, "app", "user_session"))
    return written.select("session_id", "revoked_at")


def email_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.normalise_emails(_t(spark, data_dir, "user_account"))


def rate_limit_decisions(spark: SparkSession, data_dir: str, limit: int = 30, window_s: int = 60) -> DataFrame:
    return acc.rate_limit_decisions(_t(spark, data_dir, "access_log"), limit, window_s)


def role_replace(spark: SparkSession, user_role: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply role replacement requests, write the new user_role table and the rejected requests."""
    result, rejected = acc.replace_roles(user_role, requests)
    write_table(rejected, table_path(spark, "app", "rejected_role_requests"))
    return write_table(result, table_path(spark, "app", "user_role"))


# DuckDB statements of the same results, over views named after the tables.
BOOTSTRAP_ROLES_SQL = """
SELECT user_id,
       CASE WHEN row_number() OVER (ORDER BY created_at, user_id) = 1 THEN 'super_admin' ELSE 'viewer' END
           AS bootstrap_role,
       split_part(email, '@', 1) AS display_name
FROM user_account
"""

EMAIL_NORMALISE_SQL = """
WITH n AS (SELECT user_id, email, lower(trim(email)) AS email_norm FROM user_account)
SELECT user_id, email_norm, regexp_full_match(email_norm, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+') AS valid,
       email_norm <> email AS changed, count(*) OVER (PARTITION BY email_norm) AS collision_count
FROM n
"""

SESSION_STATE_SQL = """
SELECT s.session_id, s.user_id,
       CASE WHEN a.user_id IS NULL OR s.created_at > TIMESTAMPTZ '2026-03-01 00:00:00+00' THEN 'not_found'
            WHEN coalesce(a.status, '') <> 'active' THEN 'disabled'
            WHEN s.revoked_at IS NOT NULL AND s.revoked_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00' THEN 'revoked'
            WHEN s.expires_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00' THEN 'expired'
            ELSE 'ok' END AS state
FROM user_session s LEFT JOIN user_account a USING (user_id)
"""


def profile_upsert(spark: SparkSession, user_account: DataFrame, submissions: DataFrame,
                   stored_profiles: DataFrame | None = None) -> DataFrame:
    """Apply profile submissions, mark the accounts completed, write both tables, return the profile view."""
    import datetime as dt
    stored = stored_profiles if stored_profiles is not None else spark.createDataFrame([], acc.PROFILE_DDL)
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    profiles, rejected = acc.upsert_profiles(stored, submissions, now)
    profiles = write_table(profiles, table_path(spark, "app", "user_profile"))
    write_table(rejected, table_path(spark, "app", "rejected_profiles"))
    accepted = submissions.join(profiles.select("user_id"), "user_id", "left_semi")
    view = acc.profiles_with_defaults(user_account, profiles, accepted)
    accounts = (user_account.join(view.select("user_id", F.col("profile_completed").alias("_pc")), "user_id")
                .withColumn("profile_completed", F.col("_pc")).drop("_pc"))
    write_table(accounts, table_path(spark, "app", "user_account"))
    return view

USERS_WITH_ROLES_SQL = """
WITH r AS (SELECT user_id, list_sort(list_distinct(list(role_code))) AS roles FROM user_role GROUP BY user_id)
SELECT row_number() OVER (ORDER BY a.created_at, a.user_id) AS position, a.user_id, a.email, a.status, a.created_at,
       coalesce(r.roles, []::VARCHAR[]) AS roles
FROM user_account a LEFT JOIN r USING (user_id)
"""

EFFECTIVE_PERMISSIONS_SQL = """
WITH r AS (SELECT user_id, list_sort(list_distinct(list(role_code))) AS roles FROM user_role GROUP BY user_id),
     p AS (SELECT ur.user_id, list_sort(list_distinct(list(rp.permission_code))) AS permissions
           FROM user_role ur JOIN role_permission rp USING (role_code) GROUP BY ur.user_id)
SELECT a.user_id, a.status, coalesce(r.roles, []::VARCHAR[]) AS roles,
       coalesce(p.permissions, []::VARCHAR[]) AS permissions,
       CASE WHEN len(coalesce(r.roles, []::VARCHAR[])) = 0 THEN ['viewer'] ELSE r.roles END AS login_roles
FROM user_account a LEFT JOIN r USING (user_id) LEFT JOIN p USING (user_id)
"""

SESSION_REVOKE_SQL = """
SELECT s.session_id,
       coalesce(s.revoked_at, CASE WHEN a.status = 'disabled' THEN TIMESTAMPTZ '2026-03-01 00:00:00+00' END)
           AS revoked_at
FROM user_session s LEFT JOIN user_account a USING (user_id)
"""

PERMISSION_GATE_SQL = f"""
WITH st AS ({SESSION_STATE_SQL}),
p AS (SELECT ur.user_id, list_distinct(list(rp.permission_code)) AS permissions
      FROM user_role ur JOIN role_permission rp USING (role_code) GROUP BY ur.user_id)
SELECT st.session_id,
       CASE WHEN st.state IN ('not_found', 'revoked', 'expired') THEN 'unauthenticated'
            WHEN st.state = 'disabled' THEN 'disabled'
            WHEN NOT coalesce(list_contains(p.permissions, 'health.domain.read'), false) THEN 'denied'
            ELSE 'allowed' END AS decision
FROM st LEFT JOIN p USING (user_id)
"""
