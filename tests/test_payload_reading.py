"""What payloads hold comes out as it was written, however odd the JSON."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.helpers import envelope, raw_rows
from vitalflow.operators import canonical as can


def test_activity_texts_are_as_written(spark):
    old = [{"activityId": 12.0, "activityName": "older", "deviceName": "must not fill the gap"}]
    new = ["junk", {"activityId": 12.0, "lapCount": 12.0, "activityType": {"parentTypeId": 17}, "activityName": "", "name": "  Été ", "courseId": {"a": 1}},
           {"id": "x", "lapCount": "12", "sportSubType": True, "activityName": None, "sourceDeviceName": 5}, [{"id": "in a list"}]]
    events = can.canonical_events(raw_rows(spark, [envelope(old, "activities"), envelope({"value": 3, "activities": new}, "activities", metric_date="2026-01-03")]))
    kept = can.latest_activities(can.activity_versions(events)).orderBy("activity_id")
    assert [tuple(r) for r in kept.select("activity_id", "lap_count", *can.ACTIVITY_TEXT_FIELDS).collect()] == [
        ("12.0", None, "17", "  Été ", None, '{"a":1}'), ("x", 12, "true", None, "5", None)]


def test_main_source_wins_and_others_fill_gaps(spark):
    main = raw_rows(spark, [envelope({"totalSteps": 1}), envelope({"totalSteps": 2})])
    other = raw_rows(spark, [envelope({"totalSteps": 9, "avgStressLevel": 30}), envelope({"totalSteps": 8}, metric_date="x")], "manual_upload")
    got = can.merge_sources(can.canonical_events(main.union(other), None)).orderBy("metric_date", "metric_name").collect()
    assert [tuple(r)[2:] for r in got] == [
        ("steps_count", Decimal(8), "supplement", None, Decimal(8), False),
        ("steps_count", Decimal("1.5"), "main", Decimal("1.5"), Decimal(9), True),
        ("stress_level_avg", Decimal(30), "supplement", None, Decimal(30), False)]
