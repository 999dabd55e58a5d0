"""Mart layer: daily summaries, the wide daily overview and activity topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.functions.numeric import DECIMAL, exact_mean4

SUMMARY_COLUMNS = ["account_ref", "stat_date", "metric_name", "sample_count", "value_avg", "value_min",
                   "value_max", "latest_occurred_at", "latest_ingested_at", "quality_ok_count",
                   "quality_issue_count"]


def metric_summary(fact: DataFrame) -> DataFrame:
    """Daily metric summary per (account_ref, stat_date, metric_name).

    The grain equals the fact's grain, so when the fact was aggregated in the same
    plan the existing hash partitioning is reused and no new exchange is planned.
    """
    return (fact.groupBy("account_ref", F.col("metric_date").alias("stat_date"), "metric_name").agg(
        F.sum("source_count").cast("bigint").alias("sample_count"),
        exact_mean4("metric_value_num").alias("value_avg"),
        F.min("metric_value_num").alias("value_min"),
        F.max("metric_value_num").alias("value_max"),
        F.max("last_occurred_at").alias("latest_occurred_at"),
        F.max("latest_ingested_at").alias("latest_ingested_at"),
        F.sum(F.when(F.col("quality_flag") == "ok", F.col("source_count")).otherwise(0))
        .cast("bigint").alias("quality_ok_count"),
        F.sum(F.when(F.col("quality_flag") != "ok", F.col("source_count")).otherwise(0))
        .cast("bigint").alias("quality_issue_count"))
        .select(*SUMMARY_COLUMNS))


def metric_period(summary: DataFrame) -> DataFrame:
    """Daily summaries rolled up to calendar weeks (from Monday) and months; every day weighs the same."""
    periods = F.expr("inline(array(struct('week' AS period_type, date_sub(stat_date, weekday(stat_date)) AS period_start), "
                     "struct('month' AS period_type, trunc(stat_date, 'MM') AS period_start)))")
    return (summary.where(F.col("stat_date").isNotNull()).select("*", periods)
            .groupBy("account_ref", "period_type", "period_start", "metric_name").agg(
                F.count("value_avg").alias("day_count"), exact_mean4("value_avg").alias("value_avg"),
                F.min("value_min").alias("value_min"), F.max("value_max").alias("value_max"),
                *[F.sum(c).alias(c) for c in ("sample_count", "quality_ok_count", "quality_issue_count")]))


OVERVIEW_METRICS = ["sleep_duration_min", "resting_hr_bpm", "stress_level_avg", "body_battery_avg",
                    "steps_count", "active_kcal"]
OVERVIEW_COLUMNS = ["account_ref", "stat_date", *OVERVIEW_METRICS, "coverage_metric_count",
                    "quality_issue_count", "updated_at"]


def daily_overview(summary: DataFrame, refreshed_at=None) -> DataFrame:
    """Wide daily overview per (account_ref, stat_date): conditional aggregates, no pivot shuffle."""
    def pick(name: str, value):
        return F.max(F.when(F.col("metric_name") == name, value)).alias(name)

    avg_only = ["sleep_duration_min", "resting_hr_bpm", "stress_level_avg", "body_battery_avg"]
    aggs = [pick(n, F.col("value_avg")) for n in avg_only]
    aggs += [pick(n, F.coalesce("value_max", "value_avg", "value_min")) for n in ("steps_count", "active_kcal")]
    aggs += [F.count_if((F.col("quality_ok_count") > 0) & F.col("value_avg").isNotNull())
             .cast("int").alias("coverage_metric_count"),
             F.coalesce(F.sum("quality_issue_count"), F.lit(0)).cast("int").alias("quality_issue_count")]
    updated = F.current_timestamp() if refreshed_at is None else F.lit(refreshed_at).cast("timestamp")
    return (summary.groupBy("account_ref", "stat_date").agg(*aggs)
            .withColumn("updated_at", updated).select(*OVERVIEW_COLUMNS))


def metric_values(overview: DataFrame) -> DataFrame:
    """(account_ref, stat_date, metric_name, metric_value): the headline metrics that an account's day has."""
    pairs = ", ".join(f"struct('{m}' AS metric_name, {m} AS metric_value)" for m in OVERVIEW_METRICS)
    return (overview.where("account_ref IS NOT NULL AND stat_date IS NOT NULL")
            .select("account_ref", "stat_date", F.expr(f"inline(array({pairs}))")).where("metric_value IS NOT NULL"))


def metric_baseline(overview: DataFrame, days: int = 28, least_days: int = 7) -> DataFrame:
    """Each headline value beside the mean and spread of the account's own preceding `days` dates.

    Values more than two standard deviations away are 'high' or 'low'.  Fewer than
    `least_days` earlier values make no baseline.  The window holds one row a date.
    """
    before = Window.partitionBy("account_ref", "metric_name").orderBy(F.unix_date("stat_date")).rangeBetween(-days, -1)
    # In whole ten-thousandths the mean of equal values is that value exactly, and their deviation 0.
    units = F.col("metric_value").cast("decimal(18,4)") * 10000
    enough = F.col("baseline_days") >= least_days
    value, spread = F.col("metric_value").cast("double"), 2 * F.col("baseline_sd")
    return (metric_values(overview).select(
        "*", F.count("metric_value").over(before).alias("baseline_days"),
        F.sum(units).over(before).cast("double").alias("total"), F.stddev_samp(units.cast("double")).over(before).alias("sd"))
        .withColumn("baseline_avg", F.when(enough, F.col("total") / F.col("baseline_days") / 10000))
        .withColumn("baseline_sd", F.when(enough, F.col("sd") / 10000)).drop("total", "sd")
        .withColumn("status", F.when(~enough, "no_baseline").when(value > F.col("baseline_avg") + spread, "high")
                    .when(value < F.col("baseline_avg") - spread, "low").otherwise("usual")))


ZERO_SUMS = ["duration_seconds", "distance_meters", "calories_kcal", "elevation_gain_meters"]
NULL_SUMS = ["moving_seconds", "elapsed_seconds", "training_load", "steps_count"]
MEANS = ["avg_speed_mps", "avg_cadence_rpm", "avg_power_watts", "normalized_power_watts",
         "training_effect_aerobic", "training_effect_anaerobic", "avg_temperature_c", "avg_heart_rate_bpm"]
MAXES = ["max_speed_mps", "max_cadence_rpm", "max_power_watts", "max_temperature_c", "max_heart_rate_bpm"]

TOPIC_COLUMNS = (["account_ref", "stat_date", "activity_type", "activity_count"]
                 + [f"{c}_sum" for c in ZERO_SUMS] + [f"{c}_sum" for c in NULL_SUMS] + ["lap_count_sum"]
                 + [f"{c}_avg" for c in MEANS] + [f"{c}_max" for c in MAXES]
                 + ["route_covered_count", "gear_used_count", "latest_start_at", "updated_at"])


def activity_topic(activity_facts: DataFrame, refreshed_at=None) -> DataFrame:
    """Daily activity topic per (account_ref, activity_date, activity_type); invalid rows included."""
    aggs = [F.count(F.lit(1)).alias("activity_count")]
    aggs += [F.coalesce(F.sum(c), F.lit(0).cast(DECIMAL)).cast(DECIMAL).alias(f"{c}_sum") for c in ZERO_SUMS]
    aggs += [F.sum(c).cast(DECIMAL).alias(f"{c}_sum") for c in NULL_SUMS]
    aggs += [F.sum("lap_count").cast("bigint").alias("lap_count_sum")]
    aggs += [exact_mean4(c).alias(f"{c}_avg") for c in MEANS]
    aggs += [F.max(c).alias(f"{c}_max") for c in MAXES]
    aggs += [F.count_distinct(F.expr("nullif(route_id, '')")).alias("route_covered_count"),
             F.count_distinct(F.expr("nullif(gear_id, '')")).alias("gear_used_count"),
             F.max("start_at").alias("latest_start_at")]
    updated = F.current_timestamp() if refreshed_at is None else F.lit(refreshed_at).cast("timestamp")
    return (activity_facts.groupBy("account_ref", F.col("activity_date").alias("stat_date"), "activity_type")
            .agg(*aggs).withColumn("updated_at", updated).select(*TOPIC_COLUMNS))


def activity_topic_approx(activity_facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Fast mode of the topic distinct counts using HyperLogLog++ sketches (no distinct shuffle).

    With rsd=0.01 the sketch has 2^14 registers; small cardinalities use the
    sparse/linear-counting regime and are effectively exact.
    """
    return (activity_facts.groupBy("account_ref", F.col("activity_date").alias("stat_date"), "activity_type")
            .agg(F.approx_count_distinct(F.expr("nullif(route_id, '')"), rsd).alias("route_covered_est"),
                 F.approx_count_distinct(F.expr("nullif(gear_id, '')"), rsd).alias("gear_used_est")))
