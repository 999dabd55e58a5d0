"""Backfill gaps, calendar periods, fetch outcomes, emptied dates and reports on failing builds."""

import datetime as dt
import json
from decimal import Decimal

from vitalflow.operators import governance as gov
from vitalflow.operators import mart
from vitalflow.plans import reports
from vitalflow.plans.storage import replace_dates, write_table
from vitalflow.sources.tables import SCHEMAS

D = dt.date


def test_gaps_cover_exactly_the_missing_dates(spark):
    events = spark.createDataFrame(
        [("a", D(2026, 1, 1)), ("a", D(2026, 1, 1)), ("a", D(2026, 1, 3)), ("a", D(2026, 3, 10)), ("b", D(2026, 3, 11)),
         ("late", D(2026, 3, 12)), (None, D(2026, 1, 1)), ("c", None)], "account_ref string, metric_date date")
    rows = gov.backfill_gaps(events, D(2026, 3, 11)).orderBy("account_ref", "range_start").collect()
    assert [(r.account_ref, r.range_start, r.range_end, r.missing_days) for r in rows] == [
        ("a", D(2026, 1, 2), D(2026, 1, 2), 1), ("a", D(2026, 1, 4), D(2026, 2, 2), 30),
        ("a", D(2026, 2, 3), D(2026, 3, 4), 30), ("a", D(2026, 3, 5), D(2026, 3, 9), 5), ("a", D(2026, 3, 11), D(2026, 3, 11), 1)]
    span = gov.backfill_gaps(events, D(2026, 3, 11)).selectExpr("min(unix_seconds(backfill_start_at)) s",
                                                                "max(unix_seconds(backfill_end_at)) e").first()
    zone = dt.timezone(dt.timedelta(hours=8))
    assert span.s == dt.datetime(2026, 1, 2, tzinfo=zone).timestamp()
    assert span.e == dt.datetime(2026, 3, 11, 23, 59, 59, tzinfo=zone).timestamp()


def test_weeks_and_months_weigh_days_alike(spark):
    day = "account_ref string, stat_date date, metric_name string, sample_count long, value_avg decimal(18,4), " \
          "value_min decimal(18,4), value_max decimal(18,4), quality_ok_count long, quality_issue_count long"
    summary = spark.createDataFrame(
        [(None, D(2026, 1, 31), "steps", 9, Decimal(1), Decimal(0), Decimal(5), 9, 0),
         (None, D(2026, 2, 1), "steps", 1, Decimal(2), Decimal(1), Decimal(3), 0, 1),
         (None, D(2026, 2, 2), "steps", 1, None, None, None, 0, 1), (None, None, "steps", 1, Decimal(7), None, None, 1, 0)], day)
    got = {(r.period_type, r.period_start): (r.day_count, r.value_avg, r.value_min, r.value_max, r.sample_count)
           for r in mart.metric_period(summary).collect()}
    assert got == {("week", D(2026, 1, 26)): (2, Decimal("1.5"), 0, 5, 10), ("week", D(2026, 2, 2)): (0, None, None, None, 1),
                   ("month", D(2026, 1, 1)): (1, 1, 0, 5, 9), ("month", D(2026, 2, 1)): (1, 2, 1, 3, 2)}


def test_fetch_outcomes_decide_the_cycle(spark):
    stats = spark.createDataFrame([("j1", "success", None), ("j2", "success", None)], "job_id string, cycle_status string, message string")
    outcomes = spark.createDataFrame([("j1", "ingested"), ("j1", "no_data"), ("j1", "not_supported"), ("j2", "auth_failed")],
                                     "job_id string, outcome string")
    got = {r.job_id: r for r in gov.with_fetch_outcomes(stats, outcomes).collect()}
    assert (got["j1"].fetched_count, got["j1"].no_data_count, got["j1"].not_supported_count, got["j1"].cycle_status) == (1, 1, 1, "success")
    assert (got["j2"].cycle_status, got["j2"].message) == ("failed", "1 fetches failed")


def test_a_date_left_without_rows_is_emptied(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "v int, d date"
    write_table(spark.createDataFrame([(1, D(2026, 1, 1)), (2, D(2026, 1, 2)), (3, None), (4, D(2026, 1, 4))], schema), path, "d")
    replace_dates(spark.createDataFrame([(5, D(2026, 1, 1))], schema), path, "d", [D(2026, 1, 1), D(2026, 1, 2), None])
    assert {(r.v, r.d) for r in spark.read.schema(schema).parquet(path).collect()} == {(5, D(2026, 1, 1)), (4, D(2026, 1, 4))}


def test_reports_name_what_fails_in_a_failing_build(spark, tmp_path):
    payload = {"connector": "x", "metric_type": "activities", "metric_date": "2026-01-01",  # made up, without an account
               "data": [{"activityId": "7", "duration": 60}]}
    now = dt.datetime(2026, 1, 2)
    row = {"raw_id": "r1", "source_id": "wearable_health", "external_id": "e", "occurred_at": now, "ingested_at": now,
           "payload_hash": "h", "request_id": "q", "payload_json": json.dumps(payload)}
    names = SCHEMAS["raw_event"].names
    (spark.createDataFrame([tuple(row.get(n) for n in names)], SCHEMAS["raw_event"])
     .write.parquet(str(tmp_path / "raw_event")))
    failed = {(r.table_name, r.column_name) for r in reports.dq_not_null(spark, str(tmp_path)).collect() if not r.passed}
    assert ("canonical_activity", "account_ref") in failed
