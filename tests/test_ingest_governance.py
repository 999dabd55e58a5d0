import datetime as dt
import hashlib
import json
import os
from vitalflow.operators import governance as gov
from vitalflow.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def _requests(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["ingest_request"])


def _jobs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["sync_job"])


def test_backfill_thirty_days_boundary(spark):
    s = dt.datetime(2026, 1, 1, tzinfo=UTC)
    jobs = _jobs(spark, [
        ("j1", "health", "w", "backfill_once", s, s + dt.timedelta(days=30), "queued", None, s, None, None, None),
        ("j2", "health", "w", "backfill_once", s, s + dt.timedelta(days=30, seconds=1), "queued", None, s, None, None,
         None)])
    core = spark.createDataFrame([("health", "w", True, 60, None, s)], SCHEMAS["core_source"])
    opts = spark.createDataFrame([("health", "w", "W", True, "{}", s)], SCHEMAS["connector_option"])
    got = {r["job_id"]: r["verdict"] for r in gov.backfill_admission(jobs, core, opts).collect()}
    assert got == {"j1": "admitted", "j2": "range_too_long"}


def test_core_source_policy_kept_only_for_same_connector(spark):
    s = dt.datetime(2026, 1, 1, tzinfo=UTC)
    core = spark.createDataFrame([("health", "w", True, 30, None, s), ("time", "c", True, 30, None, s)],
                                 SCHEMAS["core_source"])
    opts = spark.createDataFrame([("health", "w", "W", True, "{}", s), ("time", "d", "D", True, "{}", s)],
                                 SCHEMAS["connector_option"])
    reqs = spark.createDataFrame([("health", "w"), ("time", "d")], "system_code string, connector_code string")
    result, rejected = gov.upsert_core_source(core, reqs, opts)
    got = {r["system_code"]: (r["connector_code"], r["auto_sync_enabled"], r["auto_sync_interval_minutes"])
           for r in result.collect()}
    assert got == {"health": ("w", True, 30), "time": ("d", False, 60)} and rejected.count() == 0


def test_config_and_allowlist(spark):
    s = dt.datetime(2026, 1, 1, tzinfo=UTC)
    opts = spark.createDataFrame([
        ("a", "x", "X", True, '{"fetch_days": "7", "metrics": " sleep, heart_rate,,sleep, bogus ", "auto_login": "off"}', s),
        ("b", "y", "Y", True, '{"fetch_days": 500, "timezone": "Mars/Base"}', s),
        ("c", "z", "Z", True, "[]", s)], SCHEMAS["connector_option"])
    cfg = {r["system_code"]: (r["fetch_days"], r["timezone"], r["auto_login"])
           for r in gov.resolve_config(opts).collect()}
    assert cfg == {"a": (7, "Asia/Shanghai", False), "b": (90, "Asia/Shanghai", True), "c": (3, "Asia/Shanghai", True)}
    al = {r["system_code"]: (r["metrics"], r["dropped"]) for r in gov.metric_allowlist(opts).collect()}
    assert al["a"] == (["sleep", "heart_rate"], ["bogus"]) and len(al["b"][0]) == 32


def test_cycle_stats_assigns_sends_to_the_run_window(spark):
    # Made-up runs and audit rows: two overlapping health runs, one other system, sends inside and outside.
    t = dt.datetime(2026, 1, 1, 10, tzinfo=UTC)
    m = dt.timedelta(minutes=1)
    jobs = _jobs(spark, [
        ("j1", "health", "w", "auto_sync", None, None, "success", None, t, t, t + 30 * m, None),
        ("j2", "health", "w", "auto_sync", None, None, "failed", None, t, t + 20 * m, t + 90 * m, "x"),
        ("j3", "time", "c", "auto_sync", None, None, "success", None, t, t, t + 30 * m, None)])
    audit = spark.createDataFrame([
        ("a1", "wearable_health", "k1", t + 5 * m, "ok", None, None, t),
        ("a2", "wearable_health", "k2", t + 25 * m, "error", "RAW_WRITE_FAILED", None, t),
        ("a3", "wearable_health", "k3", t + 80 * m, "ok", None, None, t),
        ("a4", "wearable_health", "k4", t + 200 * m, "ok", None, None, t)], SCHEMAS["request_audit"])
    got = {r["job_id"]: (r["send_count"], r["ingested_count"], r["failed_count"], r["cycle_status"])
           for r in gov.cycle_stats(jobs, audit).collect()}
    assert got == {"j1": (1, 1, 0, "success"), "j2": (2, 1, 1, "failed")}


def test_profile_upsert_overwrites_and_fills_defaults(spark):
    from vitalflow.operators import access as acc
    t = dt.datetime(2026, 1, 1, tzinfo=UTC)
    # Made-up accounts and profile submissions for the test.
    users = spark.createDataFrame([("u1", "ann@x.io", "h", "active", False, t, t),
                                   ("u2", "bob@x.io", "h", "active", False, t, t),
                                   ("u3", "@x.io", "h", "active", True, t, t)], SCHEMAS["user_account"])
    from decimal import Decimal
    stored = spark.createDataFrame([("u2", "Bobby", "Europe/Paris", "m", None, Decimal("180.00"), Decimal("80.00"), t)],
                                   acc.PROFILE_DDL)
    subs = spark.createDataFrame([("u1", "Ann", None, None, None, 170.5, None, t),
                                  ("u2", " ", "UTC", None, None, None, None, t)],
                                 "user_id string, display_name string, timezone string, gender string, "
                                 "birth_date date, height_cm double, weight_kg double, submitted_at timestamp")
    profiles, rejected = acc.upsert_profiles(stored, subs, t)
    view = {r["user_id"]: (r["display_name"], r["timezone"], r["profile_completed"], r["profile_source"])
            for r in acc.profiles_with_defaults(users, profiles, subs.where("user_id = 'u1'")).collect()}
    assert view == {"u1": ("Ann", "Asia/Shanghai", True, "stored"), "u2": ("Bobby", "Europe/Paris", False, "stored"),
                    "u3": ("user", "Asia/Shanghai", True, "default")}
    assert [r["user_id"] for r in rejected.collect()] == ["u2"]
