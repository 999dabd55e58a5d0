"""Canonical layer: stored payload snapshots -> typed events, metric rows, activities.

Payload text is parsed once per row into a VARIANT and every field is read
with variant path functions inside the JVM.  Nested payloads are flattened
by a chain of LATERAL variant_explode_outer steps, one per nesting level,
in a single map-only stage (no recursion, no per-level job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.functions.jsonpaths import (NUMBER_TYPES_RE, json_depth_sql, keep_last_of_repeated_keys, text_at,
                                           var_at)
from vitalflow.functions.numeric import (DECIMAL, divide_round4, exact_mean4, finite_decimal_text,
                                         plain_decimal_text)
from vitalflow.functions.timeutil import (BUSINESS_ZONE, parse_instant_sql, strict_date_sql)

HEALTH_SOURCE = "wearable_health"

CANONICAL_EVENT_COLUMNS = ["health_event_id", "raw_id", "external_id", "account_ref", "metric_type",
                           "metric_date", "timezone", "fetched_at", "api_method", "occurred_at",
                           "ingested_at", "data_json"]


# Kept with stored events: what later layers need beside the canonical columns.
STORED_EVENT_COLUMNS = [*CANONICAL_EVENT_COLUMNS, "payload_hash", "activity_texts"]

EVENT_FIELDS = "account_ref string, metric_type string, metric_date string, timezone string, fetched_at string, api_method string"
# Fields of an activity that are text as written, so that a number keeps its written form.
ACTIVITY_TEXTS = ("activityId string, activity_id string, summaryId string, id string, activityType string, lapCount string, "
                  "routeId string, gearId string, sportSubType string, activityName string, name string, deviceName string, "
                  "sourceDeviceName string, courseId string")
_LISTS = "struct<value: array<string>, activities: array<string>, activityList: array<string>>"
ACTIVITY_TEXTS_SQL = (
    "CASE WHEN metric_type = 'activities' THEN transform(coalesce("
    "from_json(payload_json, 'data array<string>').data, "
    + ", ".join(f"from_json(payload_json, 'data {_LISTS}').data.{key}" for key in ("value", "activities", "activityList"))
    + f"), x -> from_json(x, '{ACTIVITY_TEXTS}')) END")


def canonical_events(raw: DataFrame, source_id: str | None = HEALTH_SOURCE) -> DataFrame:
    """One typed row per stored snapshot of a source, or of all sources if `source_id` is None.

    Output has the canonical event columns plus source_id, payload_hash, `data`, the parsed
    payload data as a VARIANT ('{}' when the key is absent, JSON null kept as JSON null), and
    `activity_texts`, the fields of listed activities as written.  A payload that is no
    readable JSON has null `data`, unlike one without data.  Of a repeated key the last
    value counts.
    """
    keep_last_of_repeated_keys(raw.sparkSession)
    rows = raw if source_id is None else raw.where(F.col("source_id") == source_id)
    parsed = rows.select("raw_id", "source_id", "external_id", "occurred_at", "ingested_at", "payload_hash", "payload_json",
                         F.expr("try_parse_json(payload_json)").alias("_p"), F.from_json("payload_json", EVENT_FIELDS).alias("_f"))
    return parsed.select(
        F.col("raw_id").alias("health_event_id"), "raw_id", "source_id", "external_id", "_f.account_ref", "_f.metric_type",
        F.expr(strict_date_sql("_f.metric_date")).alias("metric_date"),
        F.expr(f"coalesce(nullif(_f.timezone, ''), '{BUSINESS_ZONE}')").alias("timezone"),
        F.expr(parse_instant_sql("_f.fetched_at")).alias("fetched_at"),
        "_f.api_method", "occurred_at", "ingested_at", "payload_hash", "payload_json",
        F.expr(f"coalesce({var_at('_p', '$.data')}, CASE WHEN _p IS NOT NULL THEN parse_json('{{}}') END)").alias("data"),
    ).withColumn("activity_texts", F.expr(ACTIVITY_TEXTS_SQL)).withColumn("data_json", F.expr("to_json(data)")).drop("payload_json")


def events_from_table(canonical: DataFrame) -> DataFrame:
    """Re-attach the parsed `data` VARIANT to rows read back from a canonical event table.

    Filters on the returned frame should use the plain columns only; see metric_rows.
    """
    keep_last_of_repeated_keys(canonical.sparkSession)
    return canonical.withColumn("data", F.expr("try_parse_json(data_json)"))


# The six headline metrics: (name, unit, source path label, alternative JSON paths in
# priority order, integer divisor applied after extraction).
SPECIAL_METRICS = [
    ("sleep_duration_min", "minutes", "$.sleep_duration",
     ["$.sleepTimeSeconds", "$.sleepTimeInSeconds", "$.dailySleepDTO.sleepTimeSeconds",
      "$.dailySleepDTO.sleepTimeInSeconds", "$.sleepScores.sleepDurationSeconds"], 60),
    ("resting_hr_bpm", "bpm", "$.resting_heart_rate",
     ["$.restingHeartRate", "$.allMetrics.metricsMap.RESTING_HEART_RATE.inMetrics[0].value",
      "$.allMetrics.metricsMap.RESTING_HEART_RATE.currentDayValue",
      "$.groupedMetrics.restingHeartRate"], 1),
    ("stress_level_avg", "score", "$.stress_level",
     ["$.avgStressLevel", "$.overallStressLevel", "$.stressAvg", "$.stressScores.overall"], 1),
    ("body_battery_avg", "score", "$.body_battery",
     ["$.bodyBatteryAverage", "$.bodyBatteryValue", "$.bodyBatteryStats.average"], 1),
    ("steps_count", "count", "$.steps",
     ["$.totalSteps", "$.summary.steps", "$.allMetrics.metricsMap.steps.currentDayValue"], 1),
    ("active_kcal", "kcal", "$.active_kcal",
     ["$.activeKilocalories", "$.activeKiloCalories", "$.summary.activeKilocalories",
      "$.allMetrics.metricsMap.activeKilocalories.currentDayValue"], 1),
]
SPECIAL_METRIC_NAMES = [m[0] for m in SPECIAL_METRICS]


def _special_value_columns(data: str = "data"):
    """Per path: the JSON value once, its type once, then the decimal it holds (if any)."""
    fetch, typed, values = [], [], []
    for m, (name, _unit, _label, paths, divisor) in enumerate(SPECIAL_METRICS):
        cands = []
        for k, path in enumerate(paths):
            x, t = f"_sx{m}_{k}", f"_st{m}_{k}"
            fetch.append(F.expr(var_at(data, path)).alias(x))
            typed.append(F.expr(f"schema_of_variant({x})").alias(t))
            s = f"try_variant_get({x}, '$', 'string')"
            cands.append(f"CASE WHEN {t} RLIKE '{NUMBER_TYPES_RE}' THEN try_cast({s} AS {DECIMAL}) "
                         f"WHEN {t} = 'STRING' THEN {plain_decimal_text(s)} END")
        first = "coalesce(" + ", ".join(cands) + ")"
        col = divide_round4(first, divisor) if divisor != 1 else F.expr(first)
        values.append(col.alias(f"_sm_{name}"))
    return fetch, typed, values


def _special_rows_sql() -> str:
    structs = ", ".join(
        f"named_struct('metric_name', '{n}', 'metric_value_num', `_sm_{n}`, "
        f"'metric_unit', '{u}', 'value_source_path', '{lbl}')"
        for n, u, lbl, _p, _d in SPECIAL_METRICS)
    return f"filter(array({structs}), x -> x.metric_value_num IS NOT NULL)"


def with_special_metrics(events: DataFrame) -> DataFrame:
    """Adds `specials`: array of the headline metric rows found in each event, in one pass."""
    extra = [c for c in events.columns]
    fetch, typed, values = _special_value_columns()
    step1 = events.select(*extra, *fetch)
    step2 = step1.select(*step1.columns, *typed)
    return (step2.select(*extra, *values)
            .select(*extra, F.expr(_special_rows_sql()).alias("specials")))


def special_metrics(events: DataFrame) -> DataFrame:
    """health_event_id x metric_name rows of the six headline metrics."""
    return (with_special_metrics(events.select("health_event_id", "data"))
            .select("health_event_id", F.expr("inline_outer(specials)"))
            .where(F.col("metric_name").isNotNull())
            .select("health_event_id", "metric_name", "metric_value_num", "metric_unit",
                    "value_source_path"))


def merge_sources(events: DataFrame) -> DataFrame:
    """Headline metrics of all sources per account and date: the main source wins, others fill gaps.

    Means are exact, rounded once to 4 decimals.  `conflict` marks values that both have
    and that differ.  Null accounts and dates form groups of their own.
    """
    # An inner inline would make Spark test `specials` on the scan, parsing each payload anew for every path.
    found = (with_special_metrics(events.select("source_id", "account_ref", "metric_date", "data"))
             .select("source_id", "account_ref", "metric_date", F.expr("inline_outer(specials)"))
             .where("metric_name IS NOT NULL")
             .withColumn("_main", F.expr(f"CASE WHEN source_id = '{HEALTH_SOURCE}' THEN metric_value_num END"))
             .withColumn("_other", F.expr("CASE WHEN _main IS NULL THEN metric_value_num END")))
    return (found.groupBy("account_ref", "metric_date", "metric_name")
            .agg(exact_mean4("_main").alias("main_value"), exact_mean4("_other").alias("other_value"))
            .select("account_ref", "metric_date", "metric_name", F.coalesce("main_value", "other_value").alias("metric_value"),
                    F.expr("if(main_value IS NOT NULL, 'main', 'supplement')").alias("origin"), "main_value", "other_value",
                    F.expr("coalesce(main_value <> other_value, false)").alias("conflict")))


def max_payload_depth(df: DataFrame, text_col: str) -> int:
    """Largest JSON nesting depth in a text column (one aggregate job, one int result)."""
    depth = df.agg(F.max(F.expr(json_depth_sql(f"`{text_col}`"))).alias("d")).first()["d"]
    return int(depth or 0)


def _explode_levels(start: DataFrame, depth: int, keep: list[str]) -> DataFrame:
    """Apply `depth` LATERAL variant_explode_outer steps to (path, v); other columns ride along."""
    spark = start.sparkSession
    cols = ", ".join(f"c.`{k}`" for k in keep)
    cur = start
    for _ in range(max(depth, 1)):
        cur = spark.sql(
            f"SELECT {cols}, "
            "CASE WHEN e.pos IS NULL THEN c.path "
            "WHEN e.key IS NULL THEN concat(c.path, '[', e.pos, ']') "
            "ELSE concat(c.path, '.', e.key) END AS path, "
            "CASE WHEN e.pos IS NULL THEN c.v ELSE e.value END AS v "
            "FROM {cur} AS c, LATERAL variant_explode_outer(c.v) AS e", cur=cur)
    return cur


KIND_FROM_TYPE_SQL = ("CASE WHEN _t RLIKE '^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)' THEN 'number' "
                      "WHEN _t = 'STRING' THEN 'string' WHEN _t = 'BOOLEAN' THEN 'boolean' "
                      "WHEN _t = 'VOID' THEN 'null' WHEN _t LIKE 'OBJECT%' THEN 'object' "
                      "WHEN _t LIKE 'ARRAY%' THEN 'array' END")


def _typed_leaves(cur: DataFrame, keep: list[str]) -> DataFrame:
    typed = (cur.where(F.col("path") != "$").withColumn("_t", F.expr("schema_of_variant(v)"))
             .withColumn("value_type", F.expr(KIND_FROM_TYPE_SQL)))
    return (typed.where(F.col("value_type").isin("number", "string", "boolean", "null"))
            .select(*keep, "path", "value_type",
                    F.expr("CASE WHEN value_type IN ('string', 'boolean') "
                           "THEN try_variant_get(v, '$', 'string') END").alias("value_text"),
                    F.expr(f"CASE WHEN value_type = 'number' "
                           f"THEN try_cast(try_variant_get(v, '$', 'string') AS {DECIMAL}) END")
                    .alias("value_num")))


def json_leaves(events: DataFrame, depth: int, carry: list[str] | None = None) -> DataFrame:
    """Flatten `data` into one row per scalar node below the root.

    `depth` must be at least the nesting depth of the data (see max_payload_depth);
    each level is one LATERAL variant_explode_outer step in the same stage.
    Scalars and empty containers pass through a step unchanged.
    """
    keep = ["health_event_id"] + list(carry or [])
    start = events.select(*keep, F.lit("$").alias("path"), F.col("data").alias("v"))
    return _typed_leaves(_explode_levels(start, depth, keep), keep)


def flatten_input(events: DataFrame) -> DataFrame:
    """Events whose payload is flattened: known metric type other than activities."""
    return events.where(F.col("metric_type").isNotNull() & (F.col("metric_type") != "activities"))


METRIC_EVENT_CARRY = ["raw_id", "account_ref", "metric_date", "metric_type", "occurred_at",
                      "ingested_at"]
CANONICAL_METRIC_COLUMNS = ["health_event_id", "raw_id", "account_ref", "metric_date", "metric_type",
                            "metric_name", "metric_value_num", "metric_value_text", "metric_unit",
                            "value_source_path", "quality_flag", "occurred_at", "ingested_at"]

# Unit by the first matching word in the path (case-insensitive):
# heart_?rate|bpm -> bpm, duration|second|time -> seconds, distance|meter -> meters,
# calorie|kcal -> kcal, percent|spo2 -> %.  Substring tests on the lower-cased path
# state the same rules without running five regular expressions per leaf.
UNIT_RULES_SQL = ("CASE WHEN contains(_lp, 'heartrate') OR contains(_lp, 'heart_rate') OR contains(_lp, 'bpm') "
                  "THEN 'bpm' "
                  "WHEN contains(_lp, 'duration') OR contains(_lp, 'second') OR contains(_lp, 'time') THEN 'seconds' "
                  "WHEN contains(_lp, 'distance') OR contains(_lp, 'meter') THEN 'meters' "
                  "WHEN contains(_lp, 'calorie') OR contains(_lp, 'kcal') THEN 'kcal' "
                  "WHEN contains(_lp, 'percent') OR contains(_lp, 'spo2') THEN '%' END")


DEFAULT_UNROLL = 8


def _node_rows(nodes: DataFrame) -> DataFrame:
    """Metric rows of expanded payload nodes, all kinds in one pass.

    Headline metrics and markers come with their values.  A leaf gives its name, number or
    short text and unit.  A container that is still closed becomes a `deep` row with its JSON.
    """
    leaf = "kind = 'leaf'"
    typed = (nodes.withColumn("_t", F.expr("schema_of_variant(v)")).withColumn("_type", F.expr(KIND_FROM_TYPE_SQL))
             .withColumn("_text", F.expr("CASE WHEN _type IN ('string', 'boolean') THEN try_variant_get(v, '$', 'string') END"))
             .withColumn("_num", F.expr(f"CASE WHEN _type = 'number' THEN try_cast(try_variant_get(v, '$', 'string') AS {DECIMAL}) "
                                        f"ELSE {plain_decimal_text('_text')} END"))
             .withColumn("_json", F.expr("CASE WHEN _type IN ('object', 'array') THEN nullif(nullif(to_json(v), '{}'), '[]') END"))
             .withColumn("_lp", F.lower("path")))
    return typed.select(
        "health_event_id", *METRIC_EVENT_CARRY, F.expr("if(_json IS NOT NULL, 'deep', kind)").alias("kind"),
        F.expr(f"if({leaf}, lower(trim(BOTH '_' FROM regexp_replace(path, '[^A-Za-z0-9]+', '_'))), s_name)").alias("metric_name"),
        F.expr(f"if({leaf}, _num, s_num)").alias("metric_value_num"),
        F.expr("CASE WHEN _json IS NOT NULL THEN _json WHEN _num IS NULL THEN nullif(_text, '') END").alias("metric_value_text"),
        F.expr(f"CASE WHEN {leaf} THEN {UNIT_RULES_SQL} WHEN kind = 'special' THEN s_unit END").alias("metric_unit"),
        F.col("path").alias("value_source_path"),
        F.expr("if(kind = 'marker', s_unit, 'ok')").alias("quality_flag"),
    ).where(f"NOT {leaf} OR value_source_path <> '$' AND (metric_value_num IS NOT NULL OR char_length(metric_value_text) <= 128)")


def expanded_rows(events: DataFrame, levels: int) -> DataFrame:
    """Rows of every payload node down to `levels`, with a marker row for each event.

    Each event starts a node list with its headline metrics, a marker (the would-be fallback
    row, flagged no_data or parse_failed) and, when its payload is flattened, the payload's
    root; one explode chain then expands only the root.  No filter touches a payload-derived
    column before the chain, so Catalyst never re-inlines the JSON parse into a
    pushed-down predicate.
    """
    base = with_special_metrics(events.select("health_event_id", *METRIC_EVENT_CARRY, "data"))
    eligible = "metric_type IS NOT NULL AND metric_type <> 'activities'"
    root = ("named_struct('kind', 'leaf', 'path', '$', 'v', data, 'metric_name', CAST(NULL AS string), "
            f"'metric_value_num', CAST(NULL AS {DECIMAL}), 'metric_unit', CAST(NULL AS string))")
    marker = ("named_struct('kind', 'marker', 'path', '$', 'v', CAST(NULL AS variant), "
              f"'metric_name', 'event_payload', 'metric_value_num', CAST(NULL AS {DECIMAL}), "
              "'metric_unit', CASE WHEN to_json(data) IN ('{}', '[]') THEN 'no_data' ELSE 'parse_failed' END)")
    special = ("transform(specials, x -> named_struct('kind', 'special', 'path', x.value_source_path, "
               "'v', CAST(NULL AS variant), 'metric_name', x.metric_name, 'metric_value_num', x.metric_value_num, "
               "'metric_unit', x.metric_unit))")
    nodes = f"concat({special}, array({marker}), CASE WHEN {eligible} THEN array({root}) ELSE array() END)"
    start = (base.select("health_event_id", *METRIC_EVENT_CARRY, F.expr(f"inline_outer({nodes})"))
             .withColumnsRenamed({"metric_name": "s_name", "metric_value_num": "s_num", "metric_unit": "s_unit"}))
    return _node_rows(_explode_levels(start, levels, ["health_event_id", *METRIC_EVENT_CARRY, "kind", "s_name", "s_num", "s_unit"]))


def metric_rows(events: DataFrame, depth: int | None, stage_dir: str | None = None) -> DataFrame:
    """Long canonical metric table: headline metrics, typed payload leaves, fallback rows.

    With `stage_dir` the expanded rows are written once; `depth` may then be None: the chain
    unrolls DEFAULT_UNROLL levels, and what is still closed is expanded in a follow-up pass
    over just those containers, so payloads are scanned once and no depth limit applies.
    Events that produced nothing get their marker as the fallback row through one
    anti-join on ids.
    """
    if depth is None and stage_dir is None:
        raise ValueError("metric_rows needs a depth when it does not stage its output")
    staged = expanded_rows(events, DEFAULT_UNROLL if depth is None else depth)
    if stage_dir is not None:
        from vitalflow.plans.storage import write_table
        staged = write_table(staged, stage_dir)
    produced = staged.where(F.col("kind").isin("special", "leaf"))
    if depth is None:
        deep_rows = staged.where(F.col("kind") == "deep")
        if not deep_rows.isEmpty():
            none = {"s_name": "string", "s_num": DECIMAL, "s_unit": "string"}
            sub = deep_rows.select("health_event_id", *METRIC_EVENT_CARRY, F.lit("leaf").alias("kind"),
                                   *[F.lit(None).cast(t).alias(c) for c, t in none.items()],
                                   F.col("value_source_path").alias("path"), F.expr("parse_json(metric_value_text)").alias("v"))
            levels = max_payload_depth(deep_rows, "metric_value_text")
            produced = produced.unionByName(_node_rows(_explode_levels(sub, levels, ["health_event_id", *METRIC_EVENT_CARRY, "kind", *none])))
    # Repeated ids take so little room in files that Spark would take all of them for a small table and broadcast it.
    with_rows = produced.select("health_event_id").distinct().hint("merge")
    fallback = staged.where(F.col("kind") == "marker").join(with_rows, "health_event_id", "left_anti")
    rows = produced.unionByName(fallback)
    return rows.select(*CANONICAL_METRIC_COLUMNS).withColumn("metric_row_id", F.expr(
        "md5(concat_ws('::', health_event_id, metric_name, value_source_path, "
        "coalesce(cast(metric_value_num AS string), ''), coalesce(metric_value_text, '')))"))


# Activity measures: output column -> alternative keys in priority order.
ACTIVITY_MEASURES = [
    ("duration_seconds", ["duration", "durationInSeconds", "movingDuration"]),
    ("distance_meters", ["distance", "distanceInMeters"]),
    ("calories_kcal", ["calories", "kcal"]),
    ("avg_heart_rate_bpm", ["averageHR", "avgHR", "averageHeartRate"]),
    ("max_heart_rate_bpm", ["maxHR", "maxHeartRate"]),
    ("elevation_gain_meters", ["elevationGain", "elevationGainInMeters"]),
    ("moving_seconds", ["movingDuration"]),
    ("elapsed_seconds", ["elapsedDuration"]),
    ("avg_speed_mps", ["averageSpeed"]),
    ("max_speed_mps", ["maxSpeed"]),
    ("avg_cadence_rpm", ["averageCadence"]),
    ("max_cadence_rpm", ["maxCadence"]),
    ("avg_power_watts", ["averagePower"]),
    ("max_power_watts", ["maxPower"]),
    ("normalized_power_watts", ["normalizedPower"]),
    ("training_effect_aerobic", ["aerobicTrainingEffect"]),
    ("training_effect_anaerobic", ["anaerobicTrainingEffect"]),
    ("training_load", ["activityTrainingLoad", "trainingLoad"]),
    ("vo2max", ["vO2MaxValue"]),
    ("ftp_watts", ["functionalThresholdPower"]),
    ("steps_count", ["steps"]),
    ("avg_temperature_c", ["avgTemperature"]),
    ("max_temperature_c", ["maxTemperature"]),
]
MEASURE_COLUMNS = [m[0] for m in ACTIVITY_MEASURES]


def _first_text(a: str, keys: list[str]) -> str:
    return "coalesce(" + ", ".join(f"nullif({text_at(a, '$.' + k)}, '')" for k in keys) + ")"


def _first_written(*texts: str) -> str:
    return "coalesce(" + ", ".join(f"nullif({t}, '')" for t in texts) + ")"


ACTIVITY_TEXT_FIELDS = {
    "sport_sub_type": ["get_json_object(t.activityType, '$.parentTypeId')", "t.sportSubType"],
    "activity_name": ["t.activityName", "t.name"],
    "device_name": ["t.deviceName", "t.sourceDeviceName"],
    "course_id": ["t.courseId"],
}


def _flag(a: str, key: str) -> str:
    t = f"lower(coalesce({text_at(a, '$.' + key)}, ''))"
    return t


ACTIVITY_LIST_SQL = ("CASE WHEN try_variant_get(data, '$', 'array<variant>') IS NOT NULL "
                     "THEN try_variant_get(data, '$', 'array<variant>') "
                     "ELSE coalesce(try_variant_get(data, '$.value', 'array<variant>'), "
                     "try_variant_get(data, '$.activities', 'array<variant>'), "
                     "try_variant_get(data, '$.activityList', 'array<variant>')) END")


def activity_versions(events: DataFrame) -> DataFrame:
    """Every activity object of every activities snapshot, with its fields extracted."""
    a = "a"
    acts = (events.where(F.col("metric_type") == "activities")
            .select("health_event_id", "account_ref", "metric_date", "activity_texts",
                    F.posexplode(F.expr(ACTIVITY_LIST_SQL)).alias("list_pos", "a"))
            .where("schema_of_variant(a) LIKE 'OBJECT%'").withColumn("t", F.expr("get(activity_texts, list_pos)")))
    measures = [F.expr("coalesce(" + ", ".join(finite_decimal_text(text_at(a, '$.' + k)) for k in keys)
                       + ")").alias(name) for name, keys in ACTIVITY_MEASURES]
    indoor_a, indoor_b = _flag(a, "isIndoor"), _flag(a, "indoor")
    return acts.select(
        "health_event_id", "account_ref", "metric_date", "list_pos",
        F.expr(_first_written("t.activityId", "t.activity_id", "t.summaryId", "t.id")).alias("activity_id"),
        F.expr(f"coalesce({_first_text(a, ['activityType.typeKey', 'activityType.typeName', 'activityType', 'typeKey', 'type'])}, 'unknown')")
        .alias("activity_type"),
        F.expr(f"CASE WHEN {indoor_a} = 'true' THEN true WHEN {indoor_a} = 'false' THEN false "
               f"WHEN {indoor_b} = 'true' THEN true WHEN {indoor_b} = 'false' THEN false END")
        .alias("is_indoor"),
        *measures,
        F.expr("CASE WHEN trim(t.lapCount) RLIKE '^[+-]?[0-9]+$' THEN try_cast(trim(t.lapCount) AS int) END").alias("lap_count"),
        F.col("t.routeId").alias("route_id"), F.col("t.gearId").alias("gear_id"),
        *[F.expr(_first_written(*texts)).alias(name) for name, texts in ACTIVITY_TEXT_FIELDS.items()],
        F.expr(text_at(a, "$.startTimeGMT")).alias("start_time_gmt"),
        F.expr(text_at(a, "$.startTime")).alias("start_time"),
        F.expr(text_at(a, "$.startTimeLocal")).alias("start_time_local"),
        F.expr(f"to_json({a})").alias("activity_json"),
    ).where(F.col("activity_id").isNotNull())


ACTIVITY_COLUMNS = ["activity_event_id", "account_ref", "activity_id", "health_event_id", "metric_date", "list_pos",
                    "activity_type", "is_indoor", *MEASURE_COLUMNS, "lap_count", "route_id", "gear_id",
                    *ACTIVITY_TEXT_FIELDS, "start_time_gmt", "start_time", "start_time_local", "activity_json"]


def latest_activities(versions: DataFrame) -> DataFrame:
    """Keep one version per (account_ref, activity_id).

    Latest metric_date wins with unknown dates first, then the greatest event id,
    then the last list position.  max_by keeps map-side partial aggregation, so a
    heavy account does not land whole in one task before reduction.
    """
    payload_cols = [c for c in versions.columns if c not in ("account_ref", "activity_id")]
    order = F.struct(F.col("metric_date").isNull(), F.col("metric_date"),
                     F.col("health_event_id"), F.col("list_pos"))
    kept = (versions.groupBy("account_ref", "activity_id")
            .agg(F.max_by(F.struct(*payload_cols), order).alias("k"))
            .select("account_ref", "activity_id", "k.*"))
    return (kept.withColumn("activity_event_id", F.expr("md5(concat(account_ref, '::', activity_id))"))
            .select(*ACTIVITY_COLUMNS))
