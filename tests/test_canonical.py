import json
from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import envelope, raw_rows
from vitalflow.operators import canonical as can
from vitalflow.plans.pipeline import LayerBuilder, json_flatten
from vitalflow.sources.tables import read_table

GOLDEN = {"sleepTimeSeconds": 25200, "restingHeartRate": 60, "avgStressLevel": 22, "bodyBatteryAverage": 71,
          "totalSteps": 8888, "activeKilocalories": 503}


def _rows(spark, payloads):
    b = LayerBuilder(raw_rows(spark, payloads))
    return b, [r.asDict() for r in b.canonical_metric_daily().collect()]


def test_golden_payload_gives_six_specials_and_six_leaves(spark):
    _b, rows = _rows(spark, [envelope(GOLDEN)])
    assert len(rows) == 12 and all(r["quality_flag"] == "ok" for r in rows)
    special = {r["metric_name"]: (r["metric_value_num"], r["metric_unit"]) for r in rows
               if not r["value_source_path"].startswith("$.") or r["value_source_path"] in
               ("$.sleep_duration", "$.resting_heart_rate", "$.stress_level", "$.body_battery", "$.steps", "$.active_kcal")}
    assert special["sleep_duration_min"] == (Decimal("420.0000"), "minutes")
    assert special["steps_count"] == (Decimal("8888.0000"), "count")
    units = {r["metric_name"]: r["metric_unit"] for r in rows}
    assert units["sleeptimeseconds"] == "seconds" and units["restingheartrate"] == "bpm"
    assert units["activekilocalories"] == "kcal" and units["totalsteps"] is None


def test_fallback_flags_and_edge_leaves(spark):
    payloads = [envelope({}), envelope([]), envelope(None), envelope(5), envelope({"a": "x" * 129}),
                envelope({"a": "x" * 128}), envelope({"a": [{"b": 1}]}), envelope({"flag": True}),
                envelope({"userTimezone": "x"}), envelope({"a": "12.5"})]
    b, rows = _rows(spark, payloads)
    by_event = {}
    for r in rows:
        by_event.setdefault(r["health_event_id"][-2:], []).append(r)
    flags = {k: [(r["metric_name"], r["quality_flag"]) for r in v] for k, v in by_event.items()}
    assert flags["00"] == [("event_payload", "no_data")]
    assert flags["01"] == [("event_payload", "no_data")]
    assert flags["02"] == [("event_payload", "parse_failed")]
    assert flags["03"] == [("event_payload", "parse_failed")]
    assert flags["04"] == [("event_payload", "parse_failed")]
    assert flags["05"] == [("a", "ok")]
    assert by_event["06"][0]["value_source_path"] == "$.a[0].b" and by_event["06"][0]["metric_name"] == "a_0_b"
    assert by_event["07"][0]["metric_value_text"] == "true"
    assert by_event["08"][0]["metric_unit"] == "seconds"
    assert by_event["09"][0]["metric_value_num"] == Decimal("12.5000")


def _scalar_nodes(value, root=True):
    if isinstance(value, dict):
        return sum(_scalar_nodes(v, False) for v in value.values())
    if isinstance(value, list):
        return sum(_scalar_nodes(v, False) for v in value)
    return 0 if root else 1


def test_flatten_leaf_count_equals_scalar_nodes(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_event").where(F.col("source_id") == "wearable_health")
    expected = 0
    for r in raw.select("payload_json").collect():
        p = json.loads(r["payload_json"])
        if p.get("metric_type") not in (None, "activities"):
            expected += _scalar_nodes(p.get("data", {}))
    assert json_flatten(spark, small_dir).count() == expected


def test_deep_payload_is_flattened_completely(spark):
    deep = {"a": {"b": {"c": {"d": {"e": {"f": {"g": {"h": {"i": {"j": [1, [2, [3]]]}}}}}}}}}}
    b = LayerBuilder(raw_rows(spark, [envelope(deep)]))
    leaves = can.json_leaves(can.flatten_input(b.events()), b.depth()).collect()
    assert sorted(r["path"] for r in leaves) == ["$.a.b.c.d.e.f.g.h.i.j[0]", "$.a.b.c.d.e.f.g.h.i.j[1][0]",
                                                 "$.a.b.c.d.e.f.g.h.i.j[1][1][0]"]


def test_activity_latest_version_and_measures(spark):
    act = {"activityId": 7, "activityType": {"typeKey": "running"}, "startTimeGMT": "2024-01-01T20:15:00Z",
           "calories": "n/a", "kcal": 7, "lapCount": "12.0", "distance": " 1200.5 ", "isIndoor": "TRUE"}
    older = dict(act, distance="1.2e3")
    p1 = envelope({"activities": [older]}, metric_type="activities", metric_date="2024-01-01")
    p2 = envelope({"value": [act]}, metric_type="activities", metric_date="2024-01-02")
    b = LayerBuilder(raw_rows(spark, [p1, p2]))
    acts = b.activity_facts().collect()
    assert len(acts) == 1
    a = acts[0]
    assert a["calories_kcal"] == Decimal("7.0000") and a["lap_count"] is None and a["is_indoor"] is True
    assert a["distance_meters"] == Decimal("1200.5000") and a["activity_type"] == "running"
    assert str(a["activity_date"]) == "2024-01-02"


def test_layers_run_on_odd_tables(spark, data_root):
    import os
    b = LayerBuilder(read_table(spark, os.path.join(data_root, "odd"), "raw_event"))
    events = b.canonical_event().count()
    assert b.overview().count() > 0 and b.topic().count() > 0
    ids = b.canonical_metric_daily().select("health_event_id").distinct().count()
    assert ids == events


def test_staged_rows_expand_beyond_default_unroll(spark):
    deep = {"k": 1}
    for i in range(12):
        deep = {f"l{i}": [deep, i]}
    b = LayerBuilder(raw_rows(spark, [envelope(deep)]))
    paths = {r["value_source_path"] for r in b.canonical_metric_daily().collect()}
    expected_deepest = "$" + "".join(f".l{i}[0]" for i in reversed(range(12))) + ".k"
    assert expected_deepest in paths
    assert len([p for p in paths if p.startswith("$.l11")]) == 13
