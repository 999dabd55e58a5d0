"""Access control, sessions and rate limiting over the account tables."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.functions.jsonpaths import strip_ws_sql
from vitalflow.operators.common import small_side

# Functions here run inside Python workers; ship them by value so executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROLE_CODES = ["super_admin", "admin", "analyst", "viewer"]
DEFAULT_LOGIN_ROLE = "viewer"


def roles_by_user(user_role: DataFrame) -> DataFrame:
    return (user_role.groupBy("user_id")
            .agg(F.array_sort(F.collect_set("role_code")).alias("roles")))


def effective_permissions(user_account: DataFrame, user_role: DataFrame,
                          role_permission: DataFrame) -> DataFrame:
    """Roles and granted permissions per user; login falls back to the viewer role."""
    grants = small_side(role_permission.select("role_code", "permission_code").distinct())
    perms = (user_role.select("user_id", "role_code").join(grants, "role_code")
             .groupBy("user_id").agg(F.array_sort(F.collect_set("permission_code")).alias("permissions")))
    empty = F.array().cast("array<string>")
    return (user_account.select("user_id", "status")
            .join(roles_by_user(user_role), "user_id", "left")
            .join(perms, "user_id", "left")
            .select("user_id", "status",
                    F.coalesce("roles", empty).alias("roles"),
                    F.coalesce("permissions", empty).alias("permissions"))
            .withColumn("login_roles", F.when(F.size("roles") == 0, F.array(F.lit(DEFAULT_LOGIN_ROLE)))
                        .otherwise(F.col("roles"))))


def users_with_roles(user_account: DataFrame, user_role: DataFrame) -> DataFrame:
    """Users with their sorted role codes (position is added by the caller)."""
    empty = F.array().cast("array<string>")
    return (user_account.select("user_id", "email", "status", "created_at")
            .join(roles_by_user(user_role), "user_id", "left")
            .withColumn("roles", F.coalesce("roles", empty)))


def bootstrap_roles(user_account: DataFrame) -> DataFrame:
    """First registered account becomes super_admin, the rest viewer; display name from email."""
    first = user_account.select(F.min(F.struct("created_at", "user_id")).alias("k")).first()["k"]
    first_id = first["user_id"] if first is not None else None
    return user_account.select(
        "user_id",
        F.when(F.col("user_id") == F.lit(first_id), "super_admin").otherwise("viewer").alias("bootstrap_role"),
        F.substring_index("email", "@", 1).alias("display_name"))


def session_state(user_session: DataFrame, user_account: DataFrame, as_of) -> DataFrame:
    """State of every refresh session at an as-of instant."""
    t = F.lit(as_of).cast("timestamp")
    acc = user_account.select("user_id", F.col("status").alias("_status"), F.lit(True).alias("_known"))
    s = user_session.join(acc, "user_id", "left")
    state = (F.when(F.col("_known").isNull() | (F.col("created_at") > t), "not_found")
             .when(F.coalesce(F.col("_status"), F.lit("")) != "active", "disabled")
             .when(F.col("revoked_at").isNotNull() & (F.col("revoked_at") <= t), "revoked")
             .when(F.col("expires_at") <= t, "expired")
             .otherwise("ok"))
    return s.select("session_id", "user_id", state.alias("state"))


def permission_gate(states: DataFrame, permissions: DataFrame, permission: str) -> DataFrame:
    """Decision per session for a request that needs `permission`."""
    p = permissions.select("user_id", "permissions")
    d = (F.when(F.col("state").isin("not_found", "revoked", "expired"), "unauthenticated")
         .when(F.col("state") == "disabled", "disabled")
         .when(~F.coalesce(F.array_contains("permissions", permission), F.lit(False)), "denied")
         .otherwise("allowed"))
    return states.join(p, "user_id", "left").select("session_id", d.alias("decision"))


def session_revoke(user_session: DataFrame, user_account: DataFrame, as_of) -> DataFrame:
    """Sessions with revoked_at set for disabled users; already revoked sessions keep their time."""
    t = F.lit(as_of).cast("timestamp")
    disabled = user_account.where(F.col("status") == "disabled").select("user_id", F.lit(True).alias("_off"))
    return (user_session.join(disabled, "user_id", "left")
            .withColumn("revoked_at", F.coalesce(F.col("revoked_at"), F.when(F.col("_off"), t)))
            .drop("_off").select(*user_session.columns))


def normalise_emails(user_account: DataFrame) -> DataFrame:
    """Trimmed lower-case email, validity, and how many accounts share it."""
    norm = user_account.select("user_id", "email", F.lower(F.expr(strip_ws_sql("email"))).alias("email_norm"))
    counts = norm.groupBy("email_norm").agg(F.count(F.lit(1)).alias("collision_count"))
    return (norm.join(counts, "email_norm", "left")
            .select("user_id", "email_norm",
                    F.col("email_norm").rlike(r"^[^@\s]+@[^@\s]+\.[^@\s]+$").alias("valid"),
                    (F.col("email_norm") != F.col("email")).alias("changed"),
                    "collision_count"))


def replace_roles(user_role: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply role-set replacement requests (user_id, requested array<string>).

    Returns (resulting user_role rows as (user_id, role_code), rejected requests
    with their unsupported entries).  Valid requests replace all of a user's rows.
    """
    allowed = F.array(*[F.lit(r) for r in ROLE_CODES])
    req = (requests.withColumn("_items", F.filter(F.expr(f"transform(requested, x -> {strip_ws_sql('x')})"),
                                                  lambda x: x != ""))
           .withColumn("_bad", F.array_distinct(F.array_except("_items", allowed)))
           .withColumn("_valid", (F.size("_items") > 0) & (F.size("_bad") == 0)))
    valid = req.where("_valid").select("user_id", F.array_distinct("_items").alias("roles"))
    rejected = req.where(~F.col("_valid")).select("user_id", "requested",
                                                  F.array_sort("_bad").alias("unsupported_roles"))
    kept = user_role.select("user_id", "role_code").join(valid.select("user_id"), "user_id", "left_anti")
    new = valid.select("user_id", F.explode("roles").alias("role_code"))
    return kept.unionByName(new).distinct(), rejected


# ---------------------------------------------------------------- rate limiting

RATE_LIMIT_OUT = "action string, ip string, hit_at timestamp, hits bigint, accepted bigint"


def decide_hits(times_us: np.ndarray, hits: np.ndarray, limit: int, window_us: int,
                carried: list | None = None) -> tuple[np.ndarray, list]:
    """Sequential rolling-window decision over distinct instants of one key.

    `carried` holds (time, accepted) pairs still inside the window from earlier
    input; the updated list is returned for stateful use.  Hits at one instant are
    taken one after another, so min(hits, free quota) of them are accepted.
    """
    live = list(carried or [])
    start = 0
    in_window = sum(a for _, a in live)
    accepted = np.zeros(len(times_us), dtype=np.int64)
    for i in range(len(times_us)):
        t = int(times_us[i])
        while start < len(live) and live[start][0] <= t - window_us:
            in_window -= live[start][1]
            start += 1
        take = min(int(hits[i]), max(limit - in_window, 0))
        if take:
            live.append((t, take))
            in_window += take
        accepted[i] = take
    return accepted, live[start:]


def _decide_segment(limit: int, window_s: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hit_at")
        ts = pdf["hit_at"].astype("int64").to_numpy() // 1000  # ns -> us
        acc, _ = decide_hits(ts, pdf["hits"].to_numpy(), limit, window_s * 1_000_000)
        return pd.DataFrame({"action": pdf["action"].to_numpy(), "ip": pdf["ip"].to_numpy(),
                             "hit_at": pdf["hit_at"].to_numpy(), "hits": pdf["hits"].to_numpy(),
                             "accepted": acc})
    return run


def independent_segments(per_instant: DataFrame, window_s: int, bucket_s: int = 86_400) -> DataFrame:
    """Tag each (action, ip, hit_at) row with `seg_start`, the start of its independent segment.

    A gap of at least the window between consecutive hits of a key empties the
    limiter, so segments separated by such gaps can be decided in parallel.
    Windows are partitioned by (key, day bucket) so a hot key is spread over many
    tasks; the hand-over between buckets goes through a small per-bucket table.
    """
    key = ["action", "ip"]
    x = per_instant.withColumn("_b", F.floor(F.unix_micros("hit_at") / (bucket_s * 1_000_000)))
    w = Window.partitionBy(*key, "_b").orderBy("hit_at")
    x = x.withColumn("_prev", F.lag("hit_at").over(w))
    per_bucket = x.groupBy(*key, "_b").agg(F.max("hit_at").alias("_last"))
    wb = Window.partitionBy(*key).orderBy("_b")
    per_bucket = per_bucket.withColumn("_prev_bucket_last", F.lag("_last").over(wb))
    x = (x.join(per_bucket.select(*key, "_b", "_prev_bucket_last"), [*key, "_b"])
         .withColumn("_prev", F.coalesce("_prev", "_prev_bucket_last"))
         .withColumn("_is_start", F.col("_prev").isNull()
                     | (F.unix_micros("hit_at") - F.unix_micros("_prev") >= window_s * 1_000_000)))
    x = x.withColumn("_run_start", F.max(F.when(F.col("_is_start"), F.col("hit_at"))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    starts = (x.groupBy(*key, "_b").agg(F.max(F.when(F.col("_is_start"), F.col("hit_at"))).alias("_bs"))
              .withColumn("_carried", F.max("_bs").over(wb.rowsBetween(Window.unboundedPreceding, -1))))
    return (x.join(starts.select(*key, "_b", "_carried"), [*key, "_b"])
            .withColumn("seg_start", F.coalesce("_run_start", "_carried"))
            .select(*key, "hit_at", "hits", "seg_start"))


def rate_limit_decisions(access_log: DataFrame, limit: int = 30, window_s: int = 60) -> DataFrame:
    """Accepted and rejected hit counts per (action, ip, hit_at) under a rolling-window limit."""
    per_instant = (access_log.groupBy("action", "ip", "hit_at")
                   .agg(F.count(F.lit(1)).alias("hits")))
    segs = independent_segments(per_instant, window_s)
    return (segs.groupBy("action", "ip", "seg_start")
            .applyInPandas(_decide_segment(limit, window_s), RATE_LIMIT_OUT))


# ---------------------------------------------------------------- profiles

PROFILE_COLUMNS = ["user_id", "display_name", "timezone", "gender", "birth_date", "height_cm", "weight_kg",
                   "updated_at"]
PROFILE_DDL = ("user_id string, display_name string, timezone string, gender string, birth_date date, "
               "height_cm decimal(6,2), weight_kg decimal(6,2), updated_at timestamp")
DEFAULT_PROFILE_ZONE = "Asia/Shanghai"


def upsert_profiles(stored: DataFrame, submissions: DataFrame, batch_time) -> tuple[DataFrame, DataFrame]:
    """Full-overwrite upsert of profile submissions (one per user, the latest submitted wins).

    Returns (new profile table, rejected submissions).  A submission needs a
    non-blank display name.
    """
    ok = F.char_length(F.trim("display_name")) > 0
    latest = (submissions.groupBy("user_id")
              .agg(F.max_by(F.struct(*[c for c in submissions.columns if c != "user_id"]), "submitted_at").alias("s"))
              .select("user_id", "s.*"))
    accepted = latest.where(ok)
    rejected = latest.where(~ok | F.col("display_name").isNull())
    new = accepted.select("user_id", F.trim("display_name").alias("display_name"),
                          F.coalesce(F.col("timezone"), F.lit(DEFAULT_PROFILE_ZONE)).alias("timezone"),
                          "gender", F.col("birth_date").cast("date"), F.col("height_cm").cast("decimal(6,2)"),
                          F.col("weight_kg").cast("decimal(6,2)"), F.lit(batch_time).cast("timestamp").alias("updated_at"))
    kept = stored.select(*PROFILE_COLUMNS).join(new.select("user_id"), "user_id", "left_anti")
    return kept.unionByName(new), rejected


def profiles_with_defaults(user_account: DataFrame, profiles: DataFrame, submitted: DataFrame) -> DataFrame:
    """One profile view per account: stored profile or defaults, and the completed flag."""
    done = submitted.select("user_id").distinct().withColumn("_submitted", F.lit(True))
    p = profiles.withColumn("_has", F.lit(True))
    local = F.substring_index("email", "@", 1)
    return (user_account.select("user_id", "email", "profile_completed")
            .join(p, "user_id", "left").join(done, "user_id", "left")
            .select("user_id",
                    F.when(F.col("_has"), F.col("display_name"))
                    .otherwise(F.when(local == "", F.lit("user")).otherwise(local)).alias("display_name"),
                    F.when(F.col("_has"), F.col("timezone")).otherwise(F.lit(DEFAULT_PROFILE_ZONE)).alias("timezone"),
                    "gender", "birth_date", "height_cm", "weight_kg",
                    (F.coalesce("profile_completed", F.lit(False)) | F.coalesce("_submitted", F.lit(False)))
                    .alias("profile_completed"),
                    F.when(F.col("_has"), F.lit("stored")).otherwise(F.lit("default")).alias("profile_source")))
