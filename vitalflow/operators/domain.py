"""Domain layer: daily metric facts and activity facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.functions.numeric import exact_mean4
from vitalflow.functions.timeutil import local_date_sql

METRIC_FACT_COLUMNS = ["domain_metric_row_id", "account_ref", "metric_date", "metric_name", "metric_type",
                       "metric_value_num", "metric_value_text", "metric_unit", "quality_flag",
                       "source_count", "first_occurred_at", "last_occurred_at", "latest_ingested_at",
                       "is_valid"]

QUALITY_FLAGS = ["ok", "no_data", "parse_failed", "not_supported"]


def metric_daily_fact(metric_rows: DataFrame) -> DataFrame:
    """One row per (account_ref, metric_date, metric_name) with exact means and a quality roll-up."""
    agg = (metric_rows.groupBy("account_ref", "metric_date", "metric_name").agg(
        F.max("metric_type").alias("metric_type"),
        exact_mean4("metric_value_num").alias("metric_value_num"),
        F.max(F.expr("nullif(metric_value_text, '')")).alias("metric_value_text"),
        F.max(F.expr("nullif(metric_unit, '')")).alias("metric_unit"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("quality_flag") == "ok").alias("_ok"),
        F.count_if(F.col("quality_flag") == "no_data").alias("_nd"),
        F.count_if(F.col("quality_flag") == "not_supported").alias("_ns"),
        F.min("occurred_at").alias("first_occurred_at"),
        F.max("occurred_at").alias("last_occurred_at"),
        F.max("ingested_at").alias("latest_ingested_at")))
    return agg.select(
        F.expr("md5(concat_ws('::', coalesce(account_ref, ''), "
               "coalesce(date_format(metric_date, 'yyyy-MM-dd'), ''), coalesce(metric_name, '')))")
        .alias("domain_metric_row_id"),
        "account_ref", "metric_date", "metric_name", "metric_type", "metric_value_num",
        "metric_value_text", "metric_unit",
        F.expr("CASE WHEN _ok > 0 THEN 'ok' WHEN _nd = _n THEN 'no_data' "
               "WHEN _ns = _n THEN 'not_supported' ELSE 'parse_failed' END").alias("quality_flag"),
        F.col("_n").cast("int").alias("source_count"),
        "first_occurred_at", "last_occurred_at", "latest_ingested_at",
        F.expr("_ok > 0 AND metric_value_num IS NOT NULL").alias("is_valid"))


ISO_WITH_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?$"

START_AT_SQL = (
    f"coalesce(CASE WHEN start_time_gmt RLIKE '{ISO_WITH_OFFSET}' THEN try_cast(start_time_gmt AS timestamp) END, "
    f"CASE WHEN start_time RLIKE '{ISO_WITH_OFFSET}' THEN try_cast(start_time AS timestamp) END, "
    f"CASE WHEN start_time_local RLIKE '{ISO_LOCAL}' "
    f"THEN try_cast(concat(start_time_local, '+08:00') AS timestamp) END)")

ACTIVITY_FACT_COLUMNS = ["activity_event_id", "account_ref", "activity_id", "activity_type", "start_at",
                         "activity_date", "is_valid"]


def activity_fact(activities: DataFrame) -> DataFrame:
    """Adds start_at, business-zone activity_date and is_valid to canonical activity rows.

    The canonical activity table is already unique per (account_ref, activity_id),
    so this is a map-only projection.
    """
    return (activities.withColumn("start_at", F.expr(START_AT_SQL))
            .withColumn("activity_date", F.expr(f"coalesce({local_date_sql('start_at')}, metric_date)"))
            .withColumn("is_valid", F.expr(
                "coalesce(account_ref, '') <> '' AND coalesce(activity_id, '') <> '' "
                "AND coalesce(activity_type, '') <> ''")))
