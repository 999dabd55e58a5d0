"""Connector configuration and sync-job governance over the system tables."""

from __future__ import annotations

import datetime as dt
import zoneinfo

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.functions.jsonpaths import is_number_sql, is_string_sql, strip_ws_sql
from vitalflow.functions.timeutil import BUSINESS_ZONE, local_date_sql
from vitalflow.operators.common import small_side

# The eight data systems of the platform, in display order.
SYSTEMS = ["health", "time", "income", "finance", "ability", "relationship", "life", "security"]

# Metric types a health connector can fetch, in fetch order.
METRIC_TYPES = ["user_summary", "sleep", "heart_rate", "resting_heart_rate", "stress", "body_battery",
                "respiration", "spo2", "hrv", "intensity_minutes", "weight", "body_composition",
                "hydration", "blood_pressure", "menstrual", "pregnancy", "activities", "training_status",
                "training_readiness", "recovery_time", "max_metrics_vo2", "race_prediction", "hill_score",
                "endurance_score", "lactate_threshold", "workouts", "training_plans", "devices", "gear",
                "goals", "badges", "challenges"]
# Snapshot metrics describe current state, so only the last day of a window is fetched.
SNAPSHOT_METRICS = ["workouts", "training_plans", "devices", "gear", "goals", "badges", "challenges"]

DEFAULT_FETCH_DAYS = 3
FETCH_DAYS_RANGE = (1, 90)
TRUE_WORDS = ["1", "true", "yes", "y", "on"]
FALSE_WORDS = ["0", "false", "no", "n", "off"]
DEFAULT_INTERVAL_MINUTES = 60
MIN_INTERVAL_MINUTES = 15
MAX_INTERVAL_MINUTES = 1440
MAX_BACKFILL_DAYS = 30

# Role grants every installation starts with: (role, permission).
SEED_GRANTS = [
    ("super_admin", "profile.write"), ("super_admin", "health.connector.write"),
    ("super_admin", "health.domain.read"), ("super_admin", "health.mart.read"),
    ("super_admin", "system_source.write"), ("super_admin", "rbac.user_role.write"),
    ("admin", "profile.write"), ("admin", "health.connector.write"), ("admin", "health.domain.read"),
    ("admin", "health.mart.read"), ("admin", "system_source.write"),
    ("analyst", "profile.write"), ("analyst", "health.domain.read"), ("analyst", "health.mart.read"),
    ("viewer", "profile.write"), ("viewer", "health.mart.read"),
]


def systems_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s, i) for i, s in enumerate(SYSTEMS)], "system_code string, system_order int")


def zones_frame(spark: SparkSession) -> DataFrame:
    """Valid IANA zone identifiers (a few hundred rows, safe to broadcast)."""
    return spark.createDataFrame([(z,) for z in sorted(zoneinfo.available_timezones())], "zone string")


def distinct_options(connector_option: DataFrame) -> DataFrame:
    """connector_option with exact copies collapsed to one row per (system_code, connector_code)."""
    return (connector_option.groupBy("system_code", "connector_code")
            .agg(F.max_by(F.struct("display_name", "enabled", "config_json", "updated_at"), "updated_at")
                 .alias("o")).select("system_code", "connector_code", "o.*"))


def resolve_config(connector_option: DataFrame) -> DataFrame:
    """Typed connector settings: fetch_days (clamped), timezone (valid zone), auto_login."""
    spark = connector_option.sparkSession
    cfg = connector_option.select("system_code", "connector_code", "config_json",
                                  F.expr("try_parse_json(config_json)").alias("_c"))
    fd = "try_variant_get(_c, '$.fetch_days')"
    fd_text = "try_variant_get(_c, '$.fetch_days', 'string')"
    raw_fd = (f"CASE WHEN {is_number_sql(fd)} AND get_json_object(config_json, '$.fetch_days') RLIKE '^-?[0-9]+$' "
              f"THEN try_cast(get_json_object(config_json, '$.fetch_days') AS decimal(38,0)) "
              f"WHEN {is_string_sql(fd)} AND trim({fd_text}) RLIKE '^[+-]?[0-9]+$' "
              f"THEN try_cast(trim({fd_text}) AS decimal(38,0)) END")
    lo, hi = FETCH_DAYS_RANGE
    tz = "try_variant_get(_c, '$.timezone')"
    al = "try_variant_get(_c, '$.auto_login')"
    al_text = f"lower({strip_ws_sql('try_variant_get(_c, \'$.auto_login\', \'string\')')})"
    true_list = ", ".join(f"'{w}'" for w in TRUE_WORDS)
    false_list = ", ".join(f"'{w}'" for w in FALSE_WORDS)
    resolved = cfg.select(
        "system_code", "connector_code",
        F.expr(f"CASE WHEN ({raw_fd}) IS NULL THEN {DEFAULT_FETCH_DAYS} "
               f"ELSE cast(least(greatest({raw_fd}, {lo}), {hi}) AS int) END")
        .alias("fetch_days"),
        F.expr(f"CASE WHEN {is_string_sql(tz)} THEN try_variant_get(_c, '$.timezone', 'string') END")
        .alias("_tz"),
        F.expr(f"CASE WHEN schema_of_variant({al}) = 'BOOLEAN' THEN try_variant_get(_c, '$.auto_login', 'boolean') "
               f"WHEN {is_string_sql(al)} AND {al_text} IN ({true_list}) THEN true "
               f"WHEN {is_string_sql(al)} AND {al_text} IN ({false_list}) THEN false "
               f"ELSE true END").alias("auto_login"))
    zones = F.broadcast(zones_frame(spark))
    return (resolved.join(zones, resolved["_tz"] == zones["zone"], "left")
            .select("system_code", "connector_code", "fetch_days",
                    F.coalesce(F.col("zone"), F.lit(BUSINESS_ZONE)).alias("timezone"), "auto_login"))


def metric_allowlist(connector_option: DataFrame) -> DataFrame:
    """Ordered supported metric list per connector, with the dropped unknown entries."""
    full = F.array(*[F.lit(m) for m in METRIC_TYPES])
    m = "try_variant_get(try_parse_json(config_json), '$.metrics')"
    raw = F.expr(f"CASE WHEN {is_string_sql(m)} THEN try_variant_get(try_parse_json(config_json), '$.metrics', 'string') END")
    x = connector_option.select("system_code", "connector_code", raw.alias("_raw"))
    use_all = F.col("_raw").isNull() | (F.lower(F.expr(strip_ws_sql("_raw"))) == "all")
    items = F.filter(F.expr(f"transform(split(_raw, ','), s -> {strip_ws_sql('s')})"), lambda s: s != "")
    x = x.withColumn("_items", F.when(use_all, F.array().cast("array<string>")).otherwise(F.array_distinct(items)))
    kept = F.filter("_items", lambda s: F.array_contains(full, s))
    dropped = F.array_sort(F.array_distinct(F.filter("_items", lambda s: ~F.array_contains(full, s))))
    return x.select("system_code", "connector_code",
                    F.when(use_all | (F.size(kept) == 0), full).otherwise(kept).alias("metrics"),
                    dropped.alias("dropped"))


def fetch_plan(core_source: DataFrame, connector_option: DataFrame, as_of_date: str) -> DataFrame:
    """(system, connector, metric, date) fetches for the trailing window of each enabled core connector."""
    opts = distinct_options(connector_option)
    enabled = opts.where(F.col("enabled"))
    cfg = resolve_config(enabled).join(metric_allowlist(enabled), ["system_code", "connector_code"])
    src = core_source.where(F.col("connector_code").isNotNull()).select("system_code", "connector_code")
    plan = src.join(small_side(cfg), ["system_code", "connector_code"])
    d = F.to_date(F.lit(as_of_date))
    snapshot = F.array(*[F.lit(m) for m in SNAPSHOT_METRICS])
    return (plan.select("system_code", "connector_code", "fetch_days", F.explode("metrics").alias("metric_type"))
            .withColumn("fetch_date", F.explode(
                F.when(F.array_contains(snapshot, F.col("metric_type")), F.array(d))
                .otherwise(F.sequence(F.date_sub(d, F.col("fetch_days") - 1), d))))
            .select("system_code", "connector_code", "metric_type", "fetch_date"))


def finished_runs(sync_job: DataFrame) -> DataFrame:
    return sync_job.where(F.col("status").isin("success", "failed") & F.col("finished_at").isNotNull())


def connector_health(sync_job: DataFrame, systems: DataFrame | None = None) -> DataFrame:
    """Health counters per system: last finished run, its status, success and failure counts.

    With `systems` None, one row per system present in the jobs; else one per given system.
    """
    runs = finished_runs(sync_job)
    per = runs.groupBy("system_code").agg(
        F.max("finished_at").alias("last_run_at"),
        F.max_by("status", F.struct("finished_at", "job_id")).alias("last_status"),
        F.count_if(F.col("status") == "success").alias("success_count"),
        F.count_if(F.col("status") == "failed").alias("failure_count"))
    base = systems.select("system_code") if systems is not None else sync_job.select("system_code").distinct()
    return (base.join(per, "system_code", "left")
            .select("system_code", "last_run_at", F.coalesce("last_status", F.lit("never")).alias("last_status"),
                    F.coalesce("success_count", F.lit(0)).cast("bigint").alias("success_count"),
                    F.coalesce("failure_count", F.lit(0)).cast("bigint").alias("failure_count")))


def latest_job(sync_job: DataFrame, keys: list[str]) -> DataFrame:
    """The job with the greatest (triggered_at, job_id) per key, by partial aggregation."""
    cols = [c for c in sync_job.columns if c not in keys]
    return (sync_job.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct("triggered_at", "job_id")).alias("j"))
            .select(*keys, "j.*"))


def top_jobs_per_system(sync_job: DataFrame, n: int, salt_buckets: int = 64) -> DataFrame:
    """Most recent n jobs per system, exact, without putting a heavy system in one task.

    Phase 1 keeps the top n inside each (system, hash bucket); phase 2 ranks the at
    most salt_buckets * n survivors per system.
    """
    order = [F.col("triggered_at").desc_nulls_last(), F.col("job_id").desc_nulls_last()]
    salted = sync_job.withColumn("_salt", F.abs(F.hash("job_id")) % salt_buckets)
    local = (salted.withColumn("_r", F.row_number().over(Window.partitionBy("system_code", "_salt").orderBy(*order)))
             .where(F.col("_r") <= n).drop("_r", "_salt"))
    return (local.withColumn("rank", F.row_number().over(Window.partitionBy("system_code").orderBy(*order)))
            .where(F.col("rank") <= n))


def system_board(spark: SparkSession, connector_option: DataFrame, core_source: DataFrame,
                 sync_job: DataFrame) -> DataFrame:
    opts = distinct_options(connector_option)
    empty = F.array().cast("array<string>")
    per_opts = opts.groupBy("system_code").agg(
        F.array_sort(F.collect_list("connector_code")).alias("connectors"),
        F.array_sort(F.collect_list(F.when(F.col("enabled"), F.col("connector_code")))).alias("enabled_connectors"))
    latest = latest_job(sync_job.select("system_code", "job_id", "status", "triggered_at"), ["system_code"])
    return (systems_frame(spark).join(per_opts, "system_code", "left")
            .join(core_source.select("system_code", "connector_code", "auto_sync_enabled",
                                     "auto_sync_interval_minutes"), "system_code", "left")
            .join(latest, "system_code", "left")
            .select("system_code", F.coalesce("connectors", empty).alias("connectors"),
                    F.coalesce("enabled_connectors", empty).alias("enabled_connectors"),
                    F.col("connector_code").alias("core_connector"),
                    F.coalesce("auto_sync_enabled", F.lit(False)).alias("auto_sync_enabled"),
                    F.coalesce("auto_sync_interval_minutes", F.lit(DEFAULT_INTERVAL_MINUTES)).cast("int")
                    .alias("interval_minutes"),
                    F.col("job_id").alias("latest_job_id"), F.col("status").alias("latest_job_status"),
                    F.col("triggered_at").alias("latest_triggered_at")))


def due_for_sync(core_source: DataFrame, connector_option: DataFrame, sync_job: DataFrame, as_of) -> DataFrame:
    t = F.lit(as_of).cast("timestamp")
    enabled = (distinct_options(connector_option).where(F.col("enabled"))
               .select("system_code", "connector_code", F.lit(True).alias("_enabled")))
    pending = (sync_job.where(F.col("status").isin("queued", "running")).select("system_code").distinct()
               .withColumn("_pending", F.lit(True)))
    last_auto = (sync_job.where(F.col("job_type") == "auto_sync").groupBy("system_code")
                 .agg(F.max("triggered_at").alias("_last_auto")))
    interval = F.greatest(F.coalesce("auto_sync_interval_minutes", F.lit(DEFAULT_INTERVAL_MINUTES)),
                          F.lit(MIN_INTERVAL_MINUTES))
    x = (core_source.join(enabled, ["system_code", "connector_code"], "left")
         .join(pending, "system_code", "left").join(last_auto, "system_code", "left")
         .withColumn("next_due_at", F.col("_last_auto") + F.make_dt_interval(mins=interval)))
    reason = (F.when(F.col("connector_code").isNull() | F.col("_enabled").isNull(), "no_connector")
              .when(~F.coalesce(F.col("auto_sync_enabled"), F.lit(False)), "disabled")
              .when(F.col("_pending").isNotNull(), "pending")
              .when(F.col("_last_auto").isNull() | (t >= F.col("next_due_at")), "due")
              .otherwise("not_due"))
    return x.select("system_code", reason.alias("reason"), (reason == "due").alias("due"), "next_due_at")


def next_queued_job(sync_job: DataFrame) -> DataFrame:
    q = sync_job.where(F.col("status") == "queued")
    return (q.groupBy("system_code", "connector_code")
            .agg(F.min_by(F.struct("job_id", "job_type", "triggered_at"), F.struct("triggered_at", "job_id")).alias("j"),
                 F.count(F.lit(1)).alias("queued_count"))
            .select("system_code", "connector_code", "j.job_id", "j.job_type", "j.triggered_at", "queued_count"))


def usable_core_sources(core_source: DataFrame, connector_option: DataFrame) -> DataFrame:
    enabled = distinct_options(connector_option).where(F.col("enabled")).select("system_code", "connector_code")
    return (core_source.where(F.col("connector_code").isNotNull())
            .join(enabled, ["system_code", "connector_code"], "left_semi").select("system_code").distinct())


def backfill_admission(sync_job: DataFrame, core_source: DataFrame, connector_option: DataFrame) -> DataFrame:
    req = sync_job.where(F.col("job_type") == "backfill_once")
    running = (sync_job.where(F.col("status") == "running").groupBy("system_code")
               .agg(F.min("triggered_at").alias("_first_running")))
    usable = usable_core_sources(core_source, connector_option).withColumn("_usable", F.lit(True))
    span_us = F.unix_micros("backfill_end_at") - F.unix_micros("backfill_start_at")
    verdict = (F.when(F.col("backfill_start_at").isNull() | F.col("backfill_end_at").isNull()
                      | (F.col("backfill_start_at") > F.col("backfill_end_at")), "range_invalid")
               .when(span_us > MAX_BACKFILL_DAYS * 86_400 * 1_000_000, "range_too_long")
               .when(F.col("_usable").isNull(), "no_core_source")
               .when(F.col("_first_running").isNotNull() & (F.col("_first_running") < F.col("triggered_at")),
                     "job_running")
               .otherwise("admitted"))
    return (req.join(usable, "system_code", "left").join(running, "system_code", "left")
            .select("job_id", verdict.alias("verdict")))


def backfill_dates(sync_job: DataFrame) -> DataFrame:
    b = sync_job.where((F.col("job_type") == "backfill_once") & F.col("backfill_start_at").isNotNull()
                       & F.col("backfill_end_at").isNotNull())
    return (b.select("job_id", "system_code", F.expr(local_date_sql("backfill_start_at")).alias("_s"),
                     F.expr(local_date_sql("backfill_end_at")).alias("_e"))
            .where(F.col("_s") <= F.col("_e"))
            .select("job_id", "system_code", F.explode(F.sequence("_s", "_e")).alias("fetch_date")))


def upsert_core_source(core_source: DataFrame, requests: DataFrame, connector_option: DataFrame
                       ) -> tuple[DataFrame, DataFrame]:
    """Apply (system_code, connector_code) requests; returns (new core_source, rejected requests)."""
    enabled = distinct_options(connector_option).where(F.col("enabled")).select("system_code", "connector_code")
    ok = requests.join(enabled, ["system_code", "connector_code"], "left_semi")
    rejected = requests.join(enabled, ["system_code", "connector_code"], "left_anti")
    old = core_source.alias("o")
    new = ok.select("system_code", F.col("connector_code").alias("_req"), F.lit(True).alias("_has_req"))
    m = old.join(new, "system_code", "full")
    same = F.col("o.connector_code").eqNullSafe(F.col("_req"))
    result = m.select(
        "system_code",
        F.when(F.col("_has_req").isNotNull(), F.col("_req")).otherwise(F.col("o.connector_code")).alias("connector_code"),
        F.when(F.col("_has_req").isNull() | same, F.col("o.auto_sync_enabled")).otherwise(F.lit(False))
        .alias("auto_sync_enabled"),
        F.when(F.col("_has_req").isNull() | same, F.col("o.auto_sync_interval_minutes"))
        .otherwise(F.lit(DEFAULT_INTERVAL_MINUTES)).cast("int").alias("auto_sync_interval_minutes"),
        F.col("o.updated_by").alias("updated_by"),
        F.when(F.col("_has_req").isNotNull() & ~same, F.current_timestamp()).otherwise(F.col("o.updated_at"))
        .alias("updated_at"))
    return result, rejected


def disable_connector(connector_option: DataFrame, core_source: DataFrame, system_code: str,
                      connector_code: str) -> tuple[DataFrame, DataFrame]:
    """Disable one connector option and clear core sources pointing at it."""
    hit_opt = (F.col("system_code") == system_code) & (F.col("connector_code") == connector_code)
    options = connector_option.withColumn("enabled", F.when(hit_opt, F.lit(False)).otherwise(F.col("enabled")))
    hit_src = (F.col("system_code") == system_code) & F.coalesce(F.col("connector_code") == connector_code, F.lit(False))
    sources = (core_source
               .withColumn("auto_sync_enabled", F.when(hit_src, F.lit(False)).otherwise(F.col("auto_sync_enabled")))
               .withColumn("connector_code", F.when(hit_src, F.lit(None).cast("string")).otherwise(F.col("connector_code"))))
    return options, sources


def apply_policy_updates(core_source: DataFrame, updates: DataFrame) -> DataFrame:
    """Guarded policy updates (system_code, interval_minutes, auto_sync_enabled) -> policy per system."""
    spark = core_source.sparkSession
    u = updates.select("system_code", F.col("interval_minutes").alias("_ni"),
                       F.col("auto_sync_enabled").alias("_ne"), F.lit(True).alias("_sent"))
    cs = core_source.select("system_code", "connector_code", "auto_sync_enabled", "auto_sync_interval_minutes",
                            F.lit(True).alias("_row"))
    x = systems_frame(spark).join(cs, "system_code", "left").join(u, "system_code", "left")
    accepted = (F.col("_sent").isNotNull() & F.col("_ni").between(MIN_INTERVAL_MINUTES, MAX_INTERVAL_MINUTES)
                & F.col("_row").isNotNull() & F.col("connector_code").isNotNull())
    return x.select(
        "system_code",
        F.when(accepted, F.col("_ne")).otherwise(F.coalesce("auto_sync_enabled", F.lit(False))).alias("auto_sync_enabled"),
        F.when(accepted, F.col("_ni")).otherwise(F.coalesce("auto_sync_interval_minutes", F.lit(DEFAULT_INTERVAL_MINUTES)))
        .cast("int").alias("interval_minutes"),
        F.when(F.col("_sent").isNull(), F.lit(None).cast("string"))
        .when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("update_status"))


def seed_grants(role_permission: DataFrame) -> DataFrame:
    """role_permission after inserting absent seed grants; `inserted` marks the new pairs."""
    spark = role_permission.sparkSession
    seeds = spark.createDataFrame(SEED_GRANTS, "role_code string, permission_code string")
    existing = (role_permission.groupBy("role_code", "permission_code").agg(F.min("created_at").alias("created_at"))
                .withColumn("inserted", F.lit(False)))
    new = (seeds.join(existing, ["role_code", "permission_code"], "left_anti")
           .withColumn("created_at", F.current_timestamp()).withColumn("inserted", F.lit(True)))
    return existing.unionByName(new)


def cycle_stats(sync_job: DataFrame, request_audit: DataFrame, system_code: str = "health",
                source_id: str = "wearable_health", bucket_s: int = 3600) -> DataFrame:
    """Per started sync job: the ingest sends recorded while it ran, and the resulting status.

    Audit rows are matched to the job whose [started_at, finished_at] contains their
    received_at (the latest-started one when runs overlap).  The range join is an
    equi-join on hour buckets (each job is exploded into the few buckets it spans)
    followed by the exact interval filter, so no cross product is formed.
    """
    jobs = (sync_job.where((F.col("system_code") == system_code) & F.col("started_at").isNotNull())
            .select("job_id", "system_code", "connector_code", "started_at",
                    F.coalesce("finished_at", "started_at").alias("_end")))
    b = F.lit(bucket_s * 1_000_000)
    jb = jobs.withColumn("_bucket", F.explode(F.sequence(F.floor(F.unix_micros("started_at") / b),
                                                         F.floor(F.unix_micros("_end") / b))))
    audit = (request_audit.where(F.col("source_id") == source_id)
             .select("request_id", "received_at", "status", "error_code",
                     F.floor(F.unix_micros("received_at") / b).alias("_bucket")))
    hits = (audit.join(jb, "_bucket")
            .where((F.col("received_at") >= F.col("started_at")) & (F.col("received_at") <= F.col("_end"))))
    owner = (hits.groupBy("request_id", "received_at", "status", "error_code")
             .agg(F.max_by("job_id", F.struct("started_at", "job_id")).alias("job_id")))
    per = owner.groupBy("job_id").agg(
        F.count_if(F.col("status") == "ok").alias("ingested_count"),
        F.count_if((F.col("status") == "ok") & F.col("error_code").isNotNull()).alias("replayed_count"),
        F.count_if(F.col("status") == "error").alias("failed_count"),
        F.count_if(F.col("status") == "received").alias("pending_count"),
        F.count(F.lit(1)).alias("send_count"))
    out = jobs.join(per, "job_id", "left").fillna(0, ["ingested_count", "replayed_count", "failed_count",
                                                      "pending_count", "send_count"])
    return out.select("job_id", "system_code", "connector_code", "send_count", "ingested_count", "replayed_count",
                      "failed_count", "pending_count",
                      F.when(F.col("failed_count") == 0, "success").otherwise("failed").alias("cycle_status"),
                      F.when(F.col("failed_count") > 0, F.format_string("%d of %d sends failed", "failed_count",
                                                                         "send_count")).alias("message"))


def with_fetch_outcomes(stats: DataFrame, fetch_outcome: DataFrame) -> DataFrame:
    """Cycle statistics with what became of each job's fetches; a failed fetch or sign-in fails the cycle."""
    def n(*outcomes):
        return F.count_if(F.col("outcome").isin(*outcomes))

    per_job = fetch_outcome.groupBy("job_id").agg(
        n("ingested").alias("fetched_count"), n("no_data").alias("no_data_count"),
        n("not_supported").alias("not_supported_count"),
        n("error", "send_failed", "auth_failed").alias("fetch_failed_count"))
    counts = ["fetched_count", "no_data_count", "not_supported_count", "fetch_failed_count"]
    return (stats.join(per_job, "job_id", "left").fillna(0, counts)
            .withColumn("cycle_status", F.when(F.col("fetch_failed_count") > 0, "failed").otherwise(F.col("cycle_status")))
            .withColumn("message", F.when(F.col("fetch_failed_count") > 0, F.concat_ws(
                "; ", "message", F.format_string("%d fetches failed", "fetch_failed_count"))).otherwise(F.col("message"))))


def backfill_gaps(events: DataFrame, as_of: dt.date, max_days: int = 30) -> DataFrame:
    """Ranges of at most `max_days` dates that cover the dates without events, per account.

    An account's history runs from its first metric date to `as_of`.  Dates are made
    distinct before the window, so an account brings at most one row a date to it.
    """
    dates = (events.where(F.col("account_ref").isNotNull() & (F.col("metric_date") <= F.lit(as_of)))
             .select("account_ref", "metric_date").distinct())
    after = F.lead("metric_date").over(Window.partitionBy("account_ref").orderBy("metric_date"))
    gaps = (dates.select("account_ref", F.date_add("metric_date", 1).alias("first"),
                         F.date_sub(F.coalesce(after, F.date_add(F.lit(as_of), 1)), 1).alias("last"))
            .where("first <= last"))
    ranges = (gaps.select("*", F.explode(F.expr(f"sequence(0, datediff(last, first) div {max_days})")).alias("k"))
              .select("account_ref", F.expr(f"date_add(first, cast(k * {max_days} AS int))").alias("range_start"),
                      F.expr(f"least(last, date_add(first, cast(k * {max_days} + {max_days - 1} AS int)))").alias("range_end")))
    return ranges.select("*", F.expr("cast(datediff(range_end, range_start) + 1 AS bigint)").alias("missing_days"),
                         F.expr("timestamp_seconds(unix_date(range_start) * 86400L - 28800)").alias("backfill_start_at"),
                         F.expr("timestamp_seconds(unix_date(range_end) * 86400L + 86399 - 28800)").alias("backfill_end_at"))


def fetch_retries(fetch_outcome: DataFrame, sync_job: DataFrame) -> DataFrame:
    """Metric fetches whose latest attempt failed, with the length of the unbroken run of failures.

    Attempts at one fetch are ordered by their job's trigger time, then job id.  Sign-ins
    and outcomes of unknown jobs are left out.
    """
    fetch = ["system_code", "connector_code", "metric_type", "fetch_date"]
    failed = F.coalesce(F.col("outcome").isin("error", "send_failed"), F.lit(False))
    latest_first = Window.partitionBy(*fetch).orderBy(F.desc("triggered_at"), F.desc("job_id"))
    attempts = (fetch_outcome.where("NOT metric_type <=> 'login'")
                .join(sync_job.select("job_id", "system_code", "connector_code", "triggered_at"), "job_id")
                .withColumn("later_or_same_ended", F.count_if(~failed).over(latest_first.rowsBetween(Window.unboundedPreceding, 0))))
    order = F.struct("triggered_at", "job_id")
    return (attempts.groupBy(*fetch).agg(
        F.max_by("outcome", order).alias("last_outcome"), F.max_by("job_id", order).alias("last_job_id"),
        F.count_if(F.col("later_or_same_ended") == 0).alias("failed_attempts"),
        F.coalesce(F.bool_or(F.col("outcome") == "ingested"), F.lit(False)).alias("ever_ingested"))
        .where("failed_attempts > 0"))
