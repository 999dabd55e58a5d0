"""The checked layered build: each layer is written, then checked, before the next runs.

A failing check stops all later layers.  Later layers read the written tables
of earlier ones, so lineage is cut at every layer boundary and a lost executor
only recomputes from the last written layer.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.operators import canonical as can
from vitalflow.operators import domain as dom
from vitalflow.operators import mart
from vitalflow.operators import quality as dq
from vitalflow.operators.common import spread
from vitalflow.plans.storage import write_table
from vitalflow.session import remove_own_folder, table_path
from vitalflow.sources.tables import read_table

LAYER_ORDER = ["canonical_event", "canonical_metric_daily", "canonical_activity", "metric_daily_fact",
               "activity_fact", "mart_metric_summary", "mart_daily_overview", "mart_activity_topic"]
PARTITION_COLUMN = {"canonical_event": "metric_date", "canonical_metric_daily": "metric_date",
                    "canonical_activity": None, "metric_daily_fact": "metric_date", "activity_fact": "activity_date",
                    "mart_metric_summary": "stat_date", "mart_daily_overview": "stat_date",
                    "mart_activity_topic": "stat_date"}
KEYS = {"canonical_event": ["health_event_id"],
        "canonical_metric_daily": ["health_event_id", "metric_name", "value_source_path"],
        "canonical_activity": ["account_ref", "activity_id"],
        "metric_daily_fact": ["account_ref", "metric_date", "metric_name"],
        "activity_fact": ["account_ref", "activity_id"],
        "mart_metric_summary": ["account_ref", "stat_date", "metric_name"],
        "mart_daily_overview": ["account_ref", "stat_date"],
        "mart_activity_topic": ["account_ref", "stat_date", "activity_type"]}
REQUIRED = {"canonical_event": ["health_event_id", "raw_id", "occurred_at", "ingested_at"],
            "canonical_metric_daily": ["metric_row_id", "health_event_id", "metric_name", "value_source_path",
                                       "quality_flag"],
            "canonical_activity": ["activity_event_id", "activity_id"],
            "metric_daily_fact": ["domain_metric_row_id", "metric_name", "quality_flag", "source_count"],
            "activity_fact": ["activity_event_id", "activity_id"],
            "mart_metric_summary": ["metric_name", "sample_count"],
            "mart_daily_overview": [],
            "mart_activity_topic": ["activity_type", "activity_count"]}
QUALITY_FLAGS = ["ok", "no_data", "parse_failed", "not_supported"]


def _layer_plan(name: str, raw: DataFrame, t: dict, out_root: str) -> DataFrame:
    if name == "canonical_event":
        return can.canonical_events(spread(raw)).select(*can.STORED_EVENT_COLUMNS)
    if name == "canonical_metric_daily":
        events = can.events_from_table(t["canonical_event"])
        return can.metric_rows(events, None, os.path.join(out_root, "_stage_metric_rows"))
    if name == "canonical_activity":
        return can.latest_activities(can.activity_versions(can.events_from_table(t["canonical_event"])))
    if name == "metric_daily_fact":
        return dom.metric_daily_fact(t["canonical_metric_daily"])
    if name == "activity_fact":
        return dom.activity_fact(t["canonical_activity"])
    if name == "mart_metric_summary":
        return mart.metric_summary(t["metric_daily_fact"])
    if name == "mart_daily_overview":
        return mart.daily_overview(t["mart_metric_summary"])
    if name == "mart_activity_topic":
        return mart.activity_topic(t["activity_fact"])
    raise KeyError(name)


def layer_checks(name: str, table: DataFrame, t: dict) -> list[DataFrame]:
    """The checks run right after a layer is written; each frame has a `passed` column."""
    checks = []
    if REQUIRED[name]:
        checks.append(dq.null_counts(table, name, REQUIRED[name]))
    checks.append(dq.duplicate_keys(table, name, KEYS[name]))
    if "quality_flag" in table.columns:
        checks.append(dq.unaccepted_values(table, name, "quality_flag", QUALITY_FLAGS))
    if name == "canonical_metric_daily":
        checks.append(dq.orphans(table, ["health_event_id"], t["canonical_event"], ["health_event_id"],
                                 "canonical_metric_daily.health_event_id"))
    if name == "activity_fact":
        checks.append(dq.orphans(table, ["activity_event_id"], t["canonical_activity"], ["activity_event_id"],
                                 "activity_fact.activity_event_id"))
    return checks


def run_layered_build(spark: SparkSession, raw: DataFrame, out_root: str,
                      layers: list[str] | None = None, stop_on_failure: bool = True) -> tuple[DataFrame, dict]:
    """Build, write and check each layer in order; returns (report, written tables).

    Without `stop_on_failure` the later layers are built all the same, for reports on what is wrong.
    """
    layers = layers or LAYER_ORDER
    tables: dict[str, DataFrame] = {}
    report = []
    failed = False
    for name in layers:
        if failed:
            report.append((name, None, "skipped"))
            continue
        written = write_table(_layer_plan(name, raw, tables, out_root), os.path.join(out_root, name),
                              PARTITION_COLUMN[name])
        tables[name] = written
        if name == "canonical_metric_daily":
            remove_own_folder(spark, os.path.join(out_root, "_stage_metric_rows"))
        # All checks of the layer and its row count run as one job.
        outcome = dq.union_all(
            [written.agg(F.count(F.lit(1)).alias("n")).select(F.col("n").alias("rows"), F.lit(True).alias("passed"))]
            + [c.select(F.lit(None).cast("bigint").alias("rows"), "passed") for c in layer_checks(name, written, tables)]
        ).collect()
        ok = all(r["passed"] for r in outcome)
        rows = next(r["rows"] for r in outcome if r["rows"] is not None)
        report.append((name, rows, "passed" if ok else "failed"))
        failed = stop_on_failure and not ok
    frame = spark.createDataFrame(report, "table_name string, row_count bigint, status string")
    return frame, tables


_BUILT: dict[tuple, tuple[bool, dict]] = {}
_BUILD_LOCK = threading.RLock()


def _build_key(raw: DataFrame) -> tuple:
    """Names the raw files as they are now, so that new or rewritten ones lead to a new build."""
    newest = raw.agg(F.max("_metadata.file_modification_time")).first()[0]
    return raw.sparkSession.sparkContext.applicationId, newest, tuple(sorted(raw.inputFiles()))


def _build(spark: SparkSession, raw: DataFrame, stop_on_failure: bool) -> DataFrame:
    key = _build_key(raw)
    report, tables = run_layered_build(spark, raw, table_path(spark, "built"), stop_on_failure=stop_on_failure)
    if len(tables) == len(LAYER_ORDER):
        _BUILT[key] = all(r["status"] == "passed" for r in report.collect()), tables
    return report


def layered_build_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole checked build from the raw table; one report row per layer.

    When every layer passes, the written tables serve the reports and serving
    queries of this application (see built_layers).
    """
    with _BUILD_LOCK:
        return _build(spark, read_table(spark, data_dir, "raw_event"), stop_on_failure=True)


def built_layers(spark: SparkSession, data_dir: str, checked: bool = True) -> dict:
    """Written layer tables for a data folder, built once per application and state of the raw table.

    Tables that fail a check are only given to callers that ask for unchecked ones.
    """
    raw = read_table(spark, data_dir, "raw_event")
    key = _build_key(raw)
    with _BUILD_LOCK:
        if key not in _BUILT:
            _build(spark, raw, stop_on_failure=checked)
    passed, tables = _BUILT.get(key, (False, {}))
    if checked and not passed:
        raise RuntimeError("the layered build failed its checks; see layered_build_run")
    return tables
