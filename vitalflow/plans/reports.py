"""Data-quality, profiling and annotation reports over the written layer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.operators import annotation as ann
from vitalflow.operators import quality as dq
from vitalflow.operators.canonical import HEALTH_SOURCE
from vitalflow.operators.mart import metric_values
from vitalflow.plans.build import QUALITY_FLAGS, built_layers
from vitalflow.sources.tables import read_table

LATE_WINDOW_DAYS = 3


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    t = built_layers(spark, data_dir, checked=False)
    spec = [("canonical_event", ["health_event_id", "raw_id", "occurred_at", "ingested_at"]),
            ("canonical_metric_daily", ["metric_row_id", "health_event_id", "metric_name", "value_source_path",
                                        "quality_flag"]),
            ("canonical_activity", ["activity_event_id", "account_ref", "activity_id"]),
            ("metric_daily_fact", ["domain_metric_row_id", "metric_name", "quality_flag", "source_count"]),
            ("mart_metric_summary", ["metric_name", "sample_count"])]
    return dq.union_all([dq.null_counts(t[name], name, cols) for name, cols in spec])


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    t = built_layers(spark, data_dir, checked=False)
    raw = _t(spark, data_dir, "raw_event")
    spec = [("raw_event", raw, ["raw_id"]), ("raw_event", raw, ["source_id", "external_id"]),
            ("request_audit", _t(spark, data_dir, "request_audit"), ["request_id"]),
            ("canonical_metric_daily", t["canonical_metric_daily"], ["metric_row_id"]),
            ("canonical_activity", t["canonical_activity"], ["activity_event_id"]),
            ("metric_daily_fact", t["metric_daily_fact"], ["account_ref", "metric_date", "metric_name"]),
            ("mart_metric_summary", t["mart_metric_summary"], ["account_ref", "stat_date", "metric_name"]),
            ("mart_activity_topic", t["mart_activity_topic"], ["account_ref", "stat_date", "activity_type"])]
    return dq.union_all([dq.duplicate_keys(df, name, keys) for name, df, keys in spec])


def dq_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    t = built_layers(spark, data_dir, checked=False)
    jobs = _t(spark, data_dir, "sync_job")
    spec = [("canonical_metric_daily", t["canonical_metric_daily"], "quality_flag", QUALITY_FLAGS),
            ("metric_daily_fact", t["metric_daily_fact"], "quality_flag", QUALITY_FLAGS),
            ("sync_job", jobs, "status", ["queued", "running", "success", "failed", "canceled"]),
            ("sync_job", jobs, "job_type", ["backfill_once", "auto_sync"]),
            ("request_audit", _t(spark, data_dir, "request_audit"), "status", ["ok", "error", "received"])]
    return dq.union_all([dq.unaccepted_values(df, name, col, acc) for name, df, col, acc in spec])


def dq_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    t = built_layers(spark, data_dir, checked=False)
    users = _t(spark, data_dir, "user_account")
    checks = [
        dq.orphans(t["canonical_metric_daily"], ["health_event_id"], t["canonical_event"], ["health_event_id"],
                   "canonical_metric_daily.health_event_id"),
        dq.orphans(t["activity_fact"], ["activity_event_id"], t["canonical_activity"], ["activity_event_id"],
                   "activity_fact.activity_event_id"),
        dq.orphans(_t(spark, data_dir, "user_role"), ["user_id"], users, ["user_id"], "user_role.user_id"),
        dq.orphans(_t(spark, data_dir, "user_session"), ["user_id"], users, ["user_id"], "user_session.user_id"),
        dq.orphans(_t(spark, data_dir, "sync_job"), ["system_code", "connector_code"],
                   _t(spark, data_dir, "connector_option"), ["system_code", "connector_code"],
                   "sync_job.system_code,connector_code"),
    ]
    return dq.union_all(checks)


def dq_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = built_layers(spark, data_dir, checked=False)
    raw = _t(spark, data_dir, "raw_event").where(F.col("source_id") == HEALTH_SOURCE)

    def count_of(df, name):
        return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))

    parts = [count_of(raw, "raw_count"), count_of(t["canonical_event"], "event_count"),
             count_of(t["canonical_metric_daily"], "metric_row_count"), count_of(t["metric_daily_fact"], "fact_count"),
             count_of(t["mart_metric_summary"], "summary_count"), count_of(t["mart_daily_overview"], "overview_count"),
             count_of(t["canonical_activity"], "activity_count"), count_of(t["mart_activity_topic"], "topic_count")]
    # Each part is a one-row aggregate; joining on a constant key keeps them side by side.
    out = parts[0].withColumn("_k", F.lit(1))
    for p in parts[1:]:
        out = out.join(F.broadcast(p.withColumn("_k", F.lit(1))), "_k")
    return out.drop("_k")


def dq_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = built_layers(spark, data_dir, checked=False)
    return dq.union_all([
        dq.null_profile(t["canonical_activity"], "canonical_activity",
                        ["duration_seconds", "distance_meters", "calories_kcal", "lap_count", "is_indoor"]),
        dq.null_profile(t["activity_fact"], "activity_fact", ["start_at"]),
        dq.null_profile(t["mart_daily_overview"], "mart_daily_overview",
                        ["sleep_duration_min", "resting_hr_bpm", "stress_level_avg", "body_battery_avg",
                         "steps_count", "active_kcal"])])


def dq_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = built_layers(spark, data_dir, checked=False)
    raw = _t(spark, data_dir, "raw_event")
    ev, rows, act = t["canonical_event"], t["canonical_metric_daily"], t["canonical_activity"]

    def one(name, frame, observed, passed):
        return frame.agg(observed.cast("bigint").alias("observed")).select(
            F.lit(name).alias("name"), "observed", passed(F.col("observed")).alias("passed"))

    cnt = F.count(F.lit(1))
    # Ids of all events are too many for the driver, though their file is small enough for Spark to broadcast it.
    sources = raw.select("raw_id", "source_id").join(ev.select("raw_id").hint("merge"), "raw_id", "left_semi")
    return dq.union_all([
        one("events_nonempty", ev, cnt, lambda o: o > 0),
        one("facts_nonempty", t["metric_daily_fact"], cnt, lambda o: o > 0),
        one("topic_nonempty", t["mart_activity_topic"], cnt, lambda o: o > 0),
        one("single_source", sources, F.count_distinct("source_id"), lambda o: o == 1),
        one("no_null_metric_name", rows, F.count_if(F.col("metric_name").isNull()), lambda o: o == 0),
        one("no_empty_activity_id", act, F.count_if(F.col("activity_id") == ""), lambda o: o == 0),
        one("fallback_path", rows, F.count_if((F.col("metric_name") == "event_payload")
                                              & ~F.col("value_source_path").eqNullSafe(F.lit("$"))),
            lambda o: o == 0)])


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = built_layers(spark, data_dir)["canonical_event"]
    return (ev.groupBy("account_ref", "metric_type", "metric_date").agg(
        F.count(F.lit(1)).alias("snapshot_count"), F.count_distinct("payload_hash").alias("distinct_payloads"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))
        .withColumn("refetched", F.col("snapshot_count") > 1))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _t(spark, data_dir, "raw_event").where(F.col("source_id") == HEALTH_SOURCE)
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("occurred_at")
    return raw.groupBy("occurred_at").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(delay_us > LATE_WINDOW_DAYS * 86_400 * 1_000_000).alias("late_count"),
        F.max(F.floor(delay_us / 3_600_000_000)).cast("bigint").alias("max_delay_hours"))


def dominant_account(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = built_layers(spark, data_dir)["canonical_event"]
    counts = ev.groupBy("account_ref").agg(F.count(F.lit(1)).alias("event_count"))
    total = counts.agg(F.sum("event_count")).first()[0] or 0
    top = (counts.where(F.col("account_ref").isNotNull())
           .orderBy(F.col("event_count").desc(), F.col("account_ref").asc()).limit(1))
    return top.select("account_ref", "event_count",
                      (F.col("event_count") / F.lit(total) if total else F.lit(None)).cast("double").alias("share"))


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _t(spark, data_dir, "raw_event")
    x = raw.select("source_id", "occurred_at", "ingested_at",
                   F.get_json_object("payload_json", "$.metric_type").alias("metric_type"),
                   F.get_json_object("payload_json", "$.account_ref").alias("account_ref"))
    return x.groupBy("source_id", "metric_type").agg(
        F.count(F.lit(1)).alias("event_count"), F.count_distinct("account_ref").alias("account_count"),
        F.min("occurred_at").alias("min_occurred_at"), F.max("occurred_at").alias("max_occurred_at"),
        F.max("ingested_at").alias("max_ingested_at"))


def ingest_recent(spark: SparkSession, data_dir: str, as_of: str = "2026-03-01 00:00:00+08:00") -> DataFrame:
    t = F.lit(as_of).cast("timestamp")
    raw = _t(spark, data_dir, "raw_event").where((F.col("ingested_at") > t - F.expr("INTERVAL 24 HOURS"))
                                                 & (F.col("ingested_at") <= t))
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("occurred_at")
    return raw.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(delay_us > LATE_WINDOW_DAYS * 86_400 * 1_000_000).alias("late_count"))


def orphan_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    t = built_layers(spark, data_dir)
    raw = _t(spark, data_dir, "raw_event")
    metric = (t["canonical_metric_daily"].select("raw_id").join(raw.select("raw_id").hint("merge"), "raw_id", "left_anti")
              .agg(F.count(F.lit(1)).alias("orphan_count")).select(F.lit("metric_row").alias("kind"), "orphan_count"))
    audit = (_t(spark, data_dir, "request_audit").where(F.col("status") == "ok")
             .join(raw.select("source_id", "external_id").hint("merge"), ["source_id", "external_id"], "left_anti")
             .agg(F.count(F.lit(1)).alias("orphan_count")).select(F.lit("audit_ok").alias("kind"), "orphan_count"))
    return metric.unionByName(audit)


def topic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    topic = built_layers(spark, data_dir)["mart_activity_topic"]
    return topic.groupBy("activity_type").agg(
        F.count(F.lit(1)).alias("day_rows"), F.sum("activity_count").cast("bigint").alias("activity_count"),
        F.count_distinct("account_ref").alias("account_count"),
        F.sum("distance_meters_sum").cast("decimal(18,4)").alias("distance_meters_sum"))


def _targets(spark, data_dir):
    t = built_layers(spark, data_dir)
    return ann.annotation_targets(t["canonical_event"], t["canonical_activity"])


def annotation_admit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ann.admit(_t(spark, data_dir, "annotation"), _targets(spark, data_dir)).select("annotation_id", "verdict")


def annotated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    targets = _targets(spark, data_dir)
    return ann.annotated(ann.admit(_t(spark, data_dir, "annotation"), targets), targets)


def annotation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each account's headline metrics differ between days with a label and its other days."""
    t = built_layers(spark, data_dir)
    admitted = ann.admit(_t(spark, data_dir, "annotation"), _targets(spark, data_dir))
    return ann.label_effect(ann.labelled_days(admitted, t["canonical_event"], t["activity_fact"]),
                            metric_values(t["mart_daily_overview"]))


# DuckDB statement of the same result, over views named after the tables.
LATE_ARRIVAL_REPORT_SQL = """
SELECT occurred_at, count(*) AS event_count,
       count(*) FILTER (WHERE ingested_at - occurred_at > INTERVAL 3 DAY) AS late_count,
       max(floor(epoch(ingested_at - occurred_at) / 3600))::BIGINT AS max_delay_hours
FROM raw_event WHERE source_id = 'wearable_health'
GROUP BY occurred_at
"""

INGEST_RECENT_SQL = """
SELECT source_id, count(*) AS event_count,
       count(*) FILTER (WHERE ingested_at - occurred_at > INTERVAL 3 DAY) AS late_count
FROM raw_event
WHERE ingested_at > TIMESTAMPTZ '2026-03-01 00:00:00+08' - INTERVAL 24 HOUR
  AND ingested_at <= TIMESTAMPTZ '2026-03-01 00:00:00+08'
GROUP BY source_id
"""

DOMINANT_ACCOUNT_SQL = """
WITH c AS (SELECT json_extract_string(payload_json, '$.account_ref') AS account_ref, count(*) AS event_count
           FROM raw_event WHERE source_id = 'wearable_health' GROUP BY 1)
SELECT account_ref, event_count, event_count / (SELECT sum(event_count) FROM c)::DOUBLE AS share
FROM c WHERE account_ref IS NOT NULL
ORDER BY event_count DESC, account_ref LIMIT 1
"""

INGEST_PROFILE_SQL = """
SELECT source_id, json_extract_string(payload_json, '$.metric_type') AS metric_type, count(*) AS event_count,
       count(DISTINCT json_extract_string(payload_json, '$.account_ref')) AS account_count,
       min(occurred_at) AS min_occurred_at, max(occurred_at) AS max_occurred_at, max(ingested_at) AS max_ingested_at
FROM raw_event GROUP BY 1, 2
"""


def refetch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline metrics of days fetched more than once: first and last fetched value, and whether it moved.

    The connector re-fetches recent days because late data revises them; this shows
    how often and by how much.  min_by / max_by keep it a partial aggregation.
    """
    from vitalflow.operators import canonical as can
    from vitalflow.operators.common import spread
    events = can.canonical_events(spread(_t(spark, data_dir, "raw_event")))
    rows = (can.with_special_metrics(events.select("health_event_id", "account_ref", "metric_date", "fetched_at", "data"))
            .select("health_event_id", "account_ref", "metric_date", "fetched_at", F.expr("inline_outer(specials)"))
            .where(F.col("metric_name").isNotNull()))
    order = F.struct("fetched_at", "health_event_id")
    per = rows.groupBy("account_ref", "metric_date", "metric_name").agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        F.min_by("metric_value_num", order).alias("first_value"),
        F.max_by("metric_value_num", order).alias("last_value"),
        F.count_distinct("metric_value_num").alias("distinct_values"))
    return (per.where(F.col("snapshot_count") > 1)
            .withColumn("changed", ~F.col("first_value").eqNullSafe(F.col("last_value")))
            .withColumn("delta", (F.col("last_value") - F.col("first_value")).cast("decimal(18,4)")))


COVERAGE_METRICS = ["sleep_duration_min", "resting_hr_bpm", "stress_level_avg", "body_battery_avg", "steps_count",
                    "active_kcal"]


def metric_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: accounts in the daily overview, how many have each headline metric, and how many have all six."""
    ov = built_layers(spark, data_dir)["mart_daily_overview"]
    all_six = F.lit(True)
    for c in COVERAGE_METRICS:
        all_six = all_six & F.col(c).isNotNull()
    return ov.groupBy("stat_date").agg(
        F.count(F.lit(1)).alias("account_count"),
        *[F.count(c).alias(f"{c}_accounts") for c in COVERAGE_METRICS],
        F.count_if(all_six).alias("full_coverage_accounts"))


def _annotation_admit_sql() -> str:
    from vitalflow.plans.pipeline import CANONICAL_ACTIVITY_BASE_SQL
    uuid = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
    return f"""
WITH ev AS (SELECT raw_id AS id FROM raw_event WHERE source_id = 'wearable_health'),
act AS (SELECT activity_event_id AS id FROM ({CANONICAL_ACTIVITY_BASE_SQL}) WHERE activity_event_id IS NOT NULL)
SELECT a.annotation_id,
       CASE WHEN a.target_type IS NULL OR a.target_type NOT IN ('health_event', 'health_activity_event')
                 THEN 'bad_target_type'
            WHEN NOT coalesce(length(a.target_id) BETWEEN 1 AND 128 AND length(a.label) BETWEEN 1 AND 64
                              AND length(a.value) BETWEEN 1 AND 256, false) THEN 'bad_field'
            WHEN a.target_type = 'health_event' AND NOT regexp_full_match(a.target_id, '{uuid}') THEN 'bad_format'
            WHEN a.target_type = 'health_event' AND a.target_id NOT IN (SELECT id FROM ev) THEN 'not_found'
            WHEN a.target_type = 'health_activity_event' AND a.target_id NOT IN (SELECT id FROM act) THEN 'not_found'
            ELSE 'accepted' END AS verdict
FROM annotation a
"""


ANNOTATION_ADMIT_SQL = _annotation_admit_sql()

SIGNAL_FILTER_SQL = """
WITH r AS (SELECT raw_id, json_extract_string(payload_json, '$.metric_type') AS metric_type,
                  json_extract(payload_json, '$.data') AS d FROM raw_event),
m AS (SELECT raw_id, metric_type, d,
             json_type(d) = 'OBJECT' AND EXISTS (
               SELECT 1 FROM json_each(d) e
               WHERE e.key <> 'heartRateValues' AND e.type <> 'NULL'
                 AND NOT (e.type = 'VARCHAR' AND json_extract_string(e.value, '$') = '')
                 AND NOT (e.type = 'BOOLEAN' AND json_extract_string(e.value, '$') = 'false')
                 AND NOT (e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                          AND TRY_CAST(json_extract_string(e.value, '$') AS DOUBLE) = 0)) AS meaningful
      FROM r)
SELECT raw_id, metric_type,
       CASE WHEN d IS NULL OR json_type(d) = 'NULL' OR CAST(d AS VARCHAR) IN ('{}', '[]') THEN 'no_data'
            WHEN metric_type = 'heart_rate'
                 AND NOT (coalesce(json_type(d, '$.heartRateValues') = 'ARRAY'
                                   AND json_array_length(d, '$.heartRateValues') > 0, false)
                          OR coalesce(meaningful, false)) THEN 'no_data'
            WHEN metric_type = 'resting_heart_rate'
                 AND NOT (coalesce(json_type(d, '$.allMetrics.metricsMap') = 'OBJECT'
                                   AND CAST(json_extract(d, '$.allMetrics.metricsMap') AS VARCHAR) <> '{}', false)
                          OR coalesce(json_type(d, '$.groupedMetrics') = 'OBJECT'
                                      AND CAST(json_extract(d, '$.groupedMetrics') AS VARCHAR) <> '{}', false))
                 THEN 'no_data'
            ELSE 'signal' END AS signal
FROM m
"""

SNAPSHOT_PROFILE_SQL = """
WITH e AS (
  SELECT json_extract_string(payload_json, '$.account_ref') AS account_ref,
         json_extract_string(payload_json, '$.metric_type') AS metric_type,
         CASE WHEN regexp_full_match(json_extract_string(payload_json, '$.metric_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(json_extract_string(payload_json, '$.metric_date') AS DATE) END AS metric_date,
         json_extract_string(payload_json, '$.fetched_at') AS f, payload_hash
  FROM raw_event WHERE source_id = 'wearable_health'),
t AS (SELECT *, CASE WHEN regexp_matches(f, '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN TRY_CAST(f AS TIMESTAMPTZ)
                     WHEN nullif(trim(f), '') IS NOT NULL THEN TRY_CAST(f || '+08:00' AS TIMESTAMPTZ) END AS fetched_at
      FROM e)
SELECT account_ref, metric_type, metric_date, count(*) AS snapshot_count,
       count(DISTINCT payload_hash) AS distinct_payloads, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at, count(*) > 1 AS refetched
FROM t GROUP BY account_ref, metric_type, metric_date
"""
