"""The layered build: raw snapshots -> canonical -> domain -> mart tables.

Each public job takes (spark, data_dir), reads the stored raw table, builds
its layer in one Catalyst plan, writes the layer table under the workspace
and returns the written table.  `LayerBuilder` holds the shared plan pieces so
that a job needing several layers plans them together (and Catalyst can reuse
the shuffle partitioning between the fact, summary and overview aggregates).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.operators import canonical as can
from vitalflow.operators import domain as dom
from vitalflow.operators import mart
from vitalflow.operators.common import spread
from vitalflow.plans.storage import write_table
from vitalflow.session import new_run_dir, remove_own_folder, table_path
from vitalflow.sources.tables import read_table


@dataclass
class LayerBuilder:
    """Lazily built layer plans over one raw table."""

    raw: DataFrame
    refreshed_at: object = None
    _cache: dict = field(default_factory=dict)
    _staged: list = field(default_factory=list)

    def _memo(self, key, fn):
        if key not in self._cache:
            self._cache[key] = fn()
        return self._cache[key]

    @property
    def spark(self) -> SparkSession:
        return self.raw.sparkSession

    def events(self) -> DataFrame:
        return self._memo("events", lambda: can.canonical_events(spread(self.raw)))

    def canonical_event(self) -> DataFrame:
        return self.events().select(*can.CANONICAL_EVENT_COLUMNS)

    def depth(self) -> int:
        def compute():
            health = self.raw.where(F.col("source_id") == can.HEALTH_SOURCE)
            return max(can.max_payload_depth(health, "payload_json") - 1, 1)
        return self._memo("depth", compute)

    def metric_rows(self) -> DataFrame:
        def build():
            stage = new_run_dir(self.spark, "metric_rows_stage")
            self._staged.append(stage)
            return can.metric_rows(self.events(), None, stage)
        return self._memo("metric_rows", build)

    def cleanup(self) -> None:
        """Remove the staging folders this builder wrote; call once results are written elsewhere."""
        for path in self._staged:
            remove_own_folder(self.spark, path)
        self._staged.clear()
        self._cache.pop("metric_rows", None)

    def canonical_metric_daily(self) -> DataFrame:
        return self.metric_rows().select(*can.CANONICAL_METRIC_COLUMNS)

    def activities(self) -> DataFrame:
        return self._memo("activities",
                          lambda: can.latest_activities(can.activity_versions(self.events())))

    def activity_facts(self) -> DataFrame:
        return self._memo("activity_facts", lambda: dom.activity_fact(self.activities()))

    def metric_fact(self) -> DataFrame:
        # Rows are summed within each task first; the summary and overview reuse the
        # partitioning of the fact where their keys allow it.
        return self._memo("fact", lambda: dom.metric_daily_fact(self.metric_rows()))

    def summary(self) -> DataFrame:
        return self._memo("summary", lambda: mart.metric_summary(self.metric_fact()))

    def overview(self) -> DataFrame:
        return self._memo("overview", lambda: mart.daily_overview(self.summary(), self.refreshed_at))

    def topic(self) -> DataFrame:
        return self._memo("topic", lambda: mart.activity_topic(self.activity_facts(), self.refreshed_at))


def _builder(spark: SparkSession, data_dir: str) -> LayerBuilder:
    return LayerBuilder(read_table(spark, data_dir, "raw_event"))


def _out(spark: SparkSession, name: str) -> str:
    return table_path(spark, "layers", name)


def canonical_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed canonical event per health snapshot; written partitioned by metric_date."""
    b = _builder(spark, data_dir)
    return write_table(b.canonical_event(), _out(spark, "canonical_event"), "metric_date")


def special_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six headline metrics of every canonical event."""
    return can.special_metrics(_builder(spark, data_dir).events())


def json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scalar leaf of every non-activity payload."""
    b = _builder(spark, data_dir)
    return can.json_leaves(can.flatten_input(b.events()), b.depth())


def canonical_metric_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long canonical metric table; written partitioned by metric_date."""
    b = _builder(spark, data_dir)
    out = write_table(b.metric_rows(), _out(spark, "canonical_metric_daily"), "metric_date")
    out = out.select(*can.CANONICAL_METRIC_COLUMNS)
    b.cleanup()
    return out


CANONICAL_ACTIVITY_OUT = ["activity_event_id", "account_ref", "activity_id", "health_event_id", "metric_date",
                          "activity_type", "is_indoor", "duration_seconds", "distance_meters",
                          "calories_kcal", "lap_count", "route_id", "gear_id"]


def canonical_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each account's activity; the full-width table is written."""
    b = _builder(spark, data_dir)
    written = write_table(b.activities(), _out(spark, "canonical_activity"))
    return written.select(*CANONICAL_ACTIVITY_OUT)


def activity_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed numeric measures of each canonical activity."""
    return _builder(spark, data_dir).activities().select("account_ref", "activity_id", *can.MEASURE_COLUMNS)


def activity_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub type, name, device and course of each canonical activity, as its kept version has them."""
    return _builder(spark, data_dir).activities().select("account_ref", "activity_id", *can.ACTIVITY_TEXT_FIELDS)


def source_priority_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six headline metrics per account and date over all sources; the main source wins."""
    return can.merge_sources(can.canonical_events(spread(read_table(spark, data_dir, "raw_event")), None))


def activity_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity fact with start time and local activity date; written partitioned by activity_date."""
    b = _builder(spark, data_dir)
    facts = b.activity_facts().select(*dom.ACTIVITY_FACT_COLUMNS)
    return write_table(facts, _out(spark, "activity_fact"), "activity_date")


def metric_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metric fact; written partitioned by metric_date."""
    b = _builder(spark, data_dir)
    out = write_table(b.metric_fact().select(*dom.METRIC_FACT_COLUMNS),
                       _out(spark, "metric_daily_fact"), "metric_date")
    b.cleanup()
    return out


def mart_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metric summary mart; written partitioned by stat_date."""
    b = _builder(spark, data_dir)
    out = write_table(b.summary(), _out(spark, "mart_metric_summary"), "stat_date")
    b.cleanup()
    return out


def mart_metric_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly review mart; written partitioned by period type."""
    b = _builder(spark, data_dir)
    out = write_table(mart.metric_period(b.summary()), _out(spark, "mart_metric_period"), "period_type")
    b.cleanup()
    return out


def mart_metric_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline metrics beside each account's own trailing baseline; written partitioned by stat_date."""
    b = _builder(spark, data_dir)
    out = write_table(mart.metric_baseline(b.overview()), _out(spark, "mart_metric_baseline"), "stat_date")
    b.cleanup()
    return out


def mart_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide daily overview mart; written partitioned by stat_date."""
    b = _builder(spark, data_dir)
    out = write_table(b.overview(), _out(spark, "mart_daily_overview"), "stat_date")
    b.cleanup()
    return out


def mart_activity_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily activity topic mart; written partitioned by stat_date."""
    b = _builder(spark, data_dir)
    return write_table(b.topic(), _out(spark, "mart_activity_topic"), "stat_date")


def approx_topic_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based route and gear distinct counts per topic row."""
    return mart.activity_topic_approx(_builder(spark, data_dir).activity_facts())


def _special_metrics_sql() -> str:
    """DuckDB statement of special_metrics, built from the same metric/path table."""
    def value(path: str) -> str:
        t = f"json_type(d, '{path}')"
        s = f"json_extract_string(d, '{path}')"
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST({s} AS DECIMAL(18,4)) "
                f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '-?[0-9]+(\\.[0-9]+)?') "
                f"THEN TRY_CAST({s} AS DECIMAL(18,4)) END")

    selects = []
    for name, unit, label, paths, divisor in can.SPECIAL_METRICS:
        v = "coalesce(" + ", ".join(value(p) for p in paths) + ")"
        if divisor != 1:
            u = f"CAST(({v}) * 10000 AS BIGINT)"
            q = (f"CASE WHEN {u} < 0 THEN -((-2 * {u} + {divisor}) // {2 * divisor}) "
                 f"ELSE (2 * {u} + {divisor}) // {2 * divisor} END")
            v = f"CAST(CAST({q} AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4))"
        selects.append(f"SELECT health_event_id, '{name}' AS metric_name, {v} AS metric_value_num, "
                       f"'{unit}' AS metric_unit, '{label}' AS value_source_path FROM e")
    union = " UNION ALL ".join(selects)
    return ("WITH e AS (SELECT raw_id AS health_event_id, coalesce(json_extract(payload_json, '$.data'), '{}') AS d "
            "FROM raw_event WHERE source_id = 'wearable_health') "
            f"SELECT * FROM ({union}) WHERE metric_value_num IS NOT NULL")


SPECIAL_METRICS_SQL = _special_metrics_sql()


JSON_FLATTEN_SQL = """
WITH RECURSIVE t(health_event_id, path, j) AS (
  SELECT raw_id, '$', coalesce(json_extract(payload_json, '$.data'), '{}'::JSON)
  FROM raw_event
  WHERE source_id = 'wearable_health'
    AND json_extract_string(payload_json, '$.metric_type') IS NOT NULL
    AND json_extract_string(payload_json, '$.metric_type') <> 'activities'
  UNION ALL
  SELECT t.health_event_id,
         CASE WHEN json_type(t.j) = 'ARRAY' THEN t.path || '[' || e.key || ']' ELSE t.path || '.' || e.key END,
         e.value
  FROM t, json_each(t.j) AS e
  WHERE json_type(t.j) IN ('OBJECT', 'ARRAY')
)
SELECT health_event_id, path,
       CASE WHEN json_type(j) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number'
            WHEN json_type(j) = 'VARCHAR' THEN 'string' WHEN json_type(j) = 'BOOLEAN' THEN 'boolean'
            WHEN json_type(j) = 'NULL' THEN 'null' END AS value_type,
       CASE WHEN json_type(j) IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(j, '$') END AS value_text,
       CASE WHEN json_type(j) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN TRY_CAST(json_extract_string(j, '$') AS DECIMAL(18,4)) END AS value_num
FROM t
WHERE path <> '$' AND json_type(j) NOT IN ('OBJECT', 'ARRAY')
"""


def _exact_mean4_duckdb(col: str) -> str:
    s = f"sum(CAST(CAST({col} AS DECIMAL(38,4)) * 10000 AS HUGEINT))"
    n = f"count({col})"
    q = f"(CASE WHEN {s} < 0 THEN -((-2 * {s} + {n}) // (2 * {n})) ELSE (2 * {s} + {n}) // (2 * {n}) END)"
    return f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END"


CANONICAL_METRIC_DAILY_SQL = f"""
WITH ev AS (
  SELECT raw_id AS health_event_id, raw_id, json_extract_string(payload_json, '$.account_ref') AS account_ref,
         CASE WHEN regexp_full_match(json_extract_string(payload_json, '$.metric_date'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(json_extract_string(payload_json, '$.metric_date') AS DATE) END AS metric_date,
         json_extract_string(payload_json, '$.metric_type') AS metric_type, occurred_at, ingested_at,
         CAST(coalesce(json_extract(payload_json, '$.data'), '{{}}'::JSON) AS VARCHAR) AS data_text
  FROM raw_event WHERE source_id = 'wearable_health'),
sm AS ({SPECIAL_METRICS_SQL}),
lf AS ({JSON_FLATTEN_SQL}),
leaf AS (
  SELECT health_event_id, lower(trim(regexp_replace(path, '[^A-Za-z0-9]+', '_', 'g'), '_')) AS metric_name,
         coalesce(value_num, CASE WHEN regexp_full_match(value_text, '-?[0-9]+(\\.[0-9]+)?')
                                  THEN TRY_CAST(value_text AS DECIMAL(18,4)) END) AS metric_value_num,
         value_text, path
  FROM lf WHERE value_type <> 'null'),
leaf_rows AS (
  SELECT health_event_id, metric_name, metric_value_num,
         CASE WHEN metric_value_num IS NULL THEN nullif(value_text, '') END AS metric_value_text,
         CASE WHEN regexp_matches(path, '(?i)heart_?rate|bpm') THEN 'bpm'
              WHEN regexp_matches(path, '(?i)duration|second|time') THEN 'seconds'
              WHEN regexp_matches(path, '(?i)distance|meter') THEN 'meters'
              WHEN regexp_matches(path, '(?i)calorie|kcal') THEN 'kcal'
              WHEN regexp_matches(path, '(?i)percent|spo2') THEN '%' END AS metric_unit,
         path AS value_source_path
  FROM leaf),
produced AS (
  SELECT health_event_id, metric_name, metric_value_num, NULL::VARCHAR AS metric_value_text, metric_unit,
         value_source_path, 'ok' AS quality_flag FROM sm
  UNION ALL
  SELECT health_event_id, metric_name, metric_value_num, metric_value_text, metric_unit, value_source_path, 'ok'
  FROM leaf_rows WHERE metric_value_num IS NOT NULL OR length(metric_value_text) <= 128),
fallback AS (
  SELECT health_event_id, 'event_payload' AS metric_name, NULL::DECIMAL(18,4) AS metric_value_num,
         NULL::VARCHAR AS metric_value_text, NULL::VARCHAR AS metric_unit, '$' AS value_source_path,
         CASE WHEN data_text IN ('{{}}', '[]') THEN 'no_data' ELSE 'parse_failed' END AS quality_flag
  FROM ev WHERE health_event_id NOT IN (SELECT health_event_id FROM produced))
SELECT ev.health_event_id, ev.raw_id, ev.account_ref, ev.metric_date, ev.metric_type, r.metric_name,
       r.metric_value_num, r.metric_value_text, r.metric_unit, r.value_source_path, r.quality_flag,
       ev.occurred_at, ev.ingested_at
FROM (SELECT * FROM produced UNION ALL SELECT * FROM fallback) r JOIN ev USING (health_event_id)
"""

METRIC_DAILY_FACT_SQL = f"""
WITH rows AS ({CANONICAL_METRIC_DAILY_SQL}),
g AS (
  SELECT account_ref, metric_date, metric_name, max(metric_type) AS metric_type,
         {_exact_mean4_duckdb('metric_value_num')} AS metric_value_num,
         max(nullif(metric_value_text, '')) AS metric_value_text, max(nullif(metric_unit, '')) AS metric_unit,
         count(*) AS n, count(*) FILTER (WHERE quality_flag = 'ok') AS ok,
         count(*) FILTER (WHERE quality_flag = 'no_data') AS nd,
         count(*) FILTER (WHERE quality_flag = 'not_supported') AS ns,
         min(occurred_at) AS first_occurred_at, max(occurred_at) AS last_occurred_at,
         max(ingested_at) AS latest_ingested_at
  FROM rows GROUP BY account_ref, metric_date, metric_name)
SELECT md5(concat_ws('::', coalesce(account_ref, ''), coalesce(strftime(metric_date, '%Y-%m-%d'), ''),
                     coalesce(metric_name, ''))) AS domain_metric_row_id,
       account_ref, metric_date, metric_name, metric_type, metric_value_num, metric_value_text, metric_unit,
       CASE WHEN ok > 0 THEN 'ok' WHEN nd = n THEN 'no_data' WHEN ns = n THEN 'not_supported'
            ELSE 'parse_failed' END AS quality_flag,
       CAST(n AS INTEGER) AS source_count, first_occurred_at, last_occurred_at, latest_ingested_at,
       ok > 0 AND metric_value_num IS NOT NULL AS is_valid
FROM g
"""

MART_METRIC_SUMMARY_SQL = f"""
WITH fact AS ({METRIC_DAILY_FACT_SQL})
SELECT account_ref, metric_date AS stat_date, metric_name, CAST(sum(source_count) AS BIGINT) AS sample_count,
       {_exact_mean4_duckdb('metric_value_num')} AS value_avg, min(metric_value_num) AS value_min,
       max(metric_value_num) AS value_max, max(last_occurred_at) AS latest_occurred_at,
       max(latest_ingested_at) AS latest_ingested_at,
       CAST(sum(CASE WHEN quality_flag = 'ok' THEN source_count ELSE 0 END) AS BIGINT) AS quality_ok_count,
       CAST(sum(CASE WHEN quality_flag <> 'ok' THEN source_count ELSE 0 END) AS BIGINT) AS quality_issue_count
FROM fact GROUP BY account_ref, metric_date, metric_name
"""


def _activity_versions_duckdb() -> str:
    """DuckDB: every activity object of every activities snapshot, fields extracted."""
    def text(k):
        return f"nullif(json_extract_string(a, '$.{k}'), '')"

    def dec(k):
        t = f"trim(json_extract_string(a, '$.{k}'))"
        return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                f"THEN coalesce(TRY_CAST({t} AS DECIMAL(18,4)), CAST(TRY_CAST({t} AS DOUBLE) AS DECIMAL(18,4))) END")

    measures = ",\n       ".join("coalesce(" + ", ".join(dec(k) for k in keys) + f") AS {name}"
                                 for name, keys in can.ACTIVITY_MEASURES)

    def flag(k):
        return f"lower(coalesce(json_extract_string(a, '$.{k}'), ''))"

    return f"""
WITH ev AS (
  SELECT raw_id AS health_event_id, json_extract_string(payload_json, '$.account_ref') AS account_ref,
         CASE WHEN regexp_full_match(json_extract_string(payload_json, '$.metric_date'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(json_extract_string(payload_json, '$.metric_date') AS DATE) END AS metric_date,
         coalesce(json_extract(payload_json, '$.data'), '{{}}'::JSON) AS d
  FROM raw_event
  WHERE source_id = 'wearable_health' AND json_extract_string(payload_json, '$.metric_type') = 'activities'),
lists AS (
  SELECT health_event_id, account_ref, metric_date,
         CASE WHEN json_type(d) = 'ARRAY' THEN d
              WHEN json_type(d, '$.value') = 'ARRAY' THEN json_extract(d, '$.value')
              WHEN json_type(d, '$.activities') = 'ARRAY' THEN json_extract(d, '$.activities')
              WHEN json_type(d, '$.activityList') = 'ARRAY' THEN json_extract(d, '$.activityList') END AS lst
  FROM ev),
acts AS (
  SELECT l.health_event_id, l.account_ref, l.metric_date, CAST(e.key AS INTEGER) AS list_pos, e.value AS a
  FROM lists l, json_each(l.lst) AS e WHERE l.lst IS NOT NULL AND json_type(e.value) = 'OBJECT')
SELECT health_event_id, account_ref, metric_date, list_pos,
       coalesce({text('activityId')}, {text('activity_id')}, {text('summaryId')}, {text('id')}) AS activity_id,
       coalesce({text('activityType.typeKey')}, {text('activityType.typeName')}, {text('activityType')},
                {text('typeKey')}, {text('type')}, 'unknown') AS activity_type,
       CASE WHEN {flag('isIndoor')} = 'true' THEN true WHEN {flag('isIndoor')} = 'false' THEN false
            WHEN {flag('indoor')} = 'true' THEN true WHEN {flag('indoor')} = 'false' THEN false END AS is_indoor,
       {measures},
       CASE WHEN regexp_full_match(trim(json_extract_string(a, '$.lapCount')), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(json_extract_string(a, '$.lapCount')) AS INTEGER) END AS lap_count,
       json_extract_string(a, '$.routeId') AS route_id, json_extract_string(a, '$.gearId') AS gear_id,
       json_extract_string(a, '$.startTimeGMT') AS start_time_gmt,
       json_extract_string(a, '$.startTime') AS start_time,
       json_extract_string(a, '$.startTimeLocal') AS start_time_local
FROM acts
"""


CANONICAL_ACTIVITY_BASE_SQL = f"""
SELECT md5(account_ref || '::' || activity_id) AS activity_event_id, *
FROM (SELECT *, row_number() OVER (PARTITION BY account_ref, activity_id
                                   ORDER BY metric_date DESC NULLS FIRST, health_event_id DESC, list_pos DESC) AS rn
      FROM ({_activity_versions_duckdb()}) WHERE activity_id IS NOT NULL)
WHERE rn = 1
"""

CANONICAL_ACTIVITY_SQL = f"""
SELECT activity_event_id, account_ref, activity_id, health_event_id, metric_date, activity_type, is_indoor,
       duration_seconds, distance_meters, calories_kcal, lap_count, route_id, gear_id
FROM ({CANONICAL_ACTIVITY_BASE_SQL})
"""

ACTIVITY_MEASURES_SQL = f"""
SELECT account_ref, activity_id, {', '.join(can.MEASURE_COLUMNS)} FROM ({CANONICAL_ACTIVITY_BASE_SQL})
"""

ACTIVITY_FACT_WIDE_SQL = f"""
WITH b AS (
  SELECT *, coalesce(
      CASE WHEN regexp_full_match(start_time_gmt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
           THEN TRY_CAST(start_time_gmt AS TIMESTAMPTZ) END,
      CASE WHEN regexp_full_match(start_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
           THEN TRY_CAST(start_time AS TIMESTAMPTZ) END,
      CASE WHEN regexp_full_match(start_time_local, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?')
           THEN TRY_CAST(start_time_local || '+08:00' AS TIMESTAMPTZ) END) AS start_at
  FROM ({CANONICAL_ACTIVITY_BASE_SQL}))
SELECT *, coalesce(CAST(timezone('Asia/Shanghai', start_at) AS DATE), metric_date) AS activity_date,
       coalesce(account_ref, '') <> '' AND coalesce(activity_id, '') <> '' AND coalesce(activity_type, '') <> ''
           AS is_valid
FROM b
"""

ACTIVITY_FACT_SQL = f"""
SELECT activity_event_id, account_ref, activity_id, activity_type, start_at, activity_date, is_valid
FROM ({ACTIVITY_FACT_WIDE_SQL})
"""


def _topic_sql() -> str:
    from vitalflow.operators import mart as m
    parts = ["count(*) AS activity_count"]
    parts += [f"CAST(coalesce(sum({c}), 0) AS DECIMAL(18,4)) AS {c}_sum" for c in m.ZERO_SUMS]
    parts += [f"CAST(sum({c}) AS DECIMAL(18,4)) AS {c}_sum" for c in m.NULL_SUMS]
    parts += ["CAST(sum(lap_count) AS BIGINT) AS lap_count_sum"]
    parts += [f"{_exact_mean4_duckdb(c)} AS {c}_avg" for c in m.MEANS]
    parts += [f"max({c}) AS {c}_max" for c in m.MAXES]
    parts += ["count(DISTINCT nullif(route_id, '')) AS route_covered_count",
              "count(DISTINCT nullif(gear_id, '')) AS gear_used_count", "max(start_at) AS latest_start_at",
              "CAST(NULL AS TIMESTAMPTZ) AS updated_at"]
    return (f"SELECT account_ref, activity_date AS stat_date, activity_type, {', '.join(parts)} "
            f"FROM ({ACTIVITY_FACT_WIDE_SQL}) GROUP BY account_ref, activity_date, activity_type")


MART_ACTIVITY_TOPIC_SQL = _topic_sql()

TOPIC_ROLLUP_SQL = f"""
SELECT activity_type, count(*) AS day_rows, CAST(sum(activity_count) AS BIGINT) AS activity_count,
       count(DISTINCT account_ref) AS account_count, CAST(sum(distance_meters_sum) AS DECIMAL(18,4)) AS distance_meters_sum
FROM ({MART_ACTIVITY_TOPIC_SQL}) GROUP BY activity_type
"""

MART_DAILY_OVERVIEW_SQL = f"""
SELECT account_ref, stat_date,
       max(CASE WHEN metric_name = 'sleep_duration_min' THEN value_avg END) AS sleep_duration_min,
       max(CASE WHEN metric_name = 'resting_hr_bpm' THEN value_avg END) AS resting_hr_bpm,
       max(CASE WHEN metric_name = 'stress_level_avg' THEN value_avg END) AS stress_level_avg,
       max(CASE WHEN metric_name = 'body_battery_avg' THEN value_avg END) AS body_battery_avg,
       max(CASE WHEN metric_name = 'steps_count' THEN coalesce(value_max, value_avg, value_min) END) AS steps_count,
       max(CASE WHEN metric_name = 'active_kcal' THEN coalesce(value_max, value_avg, value_min) END) AS active_kcal,
       CAST(count(*) FILTER (WHERE quality_ok_count > 0 AND value_avg IS NOT NULL) AS INTEGER) AS coverage_metric_count,
       CAST(coalesce(sum(quality_issue_count), 0) AS INTEGER) AS quality_issue_count,
       CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM ({MART_METRIC_SUMMARY_SQL}) GROUP BY account_ref, stat_date
"""
