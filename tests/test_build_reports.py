from pyspark.sql import functions as F

from vitalflow.plans import build, pipeline, reports


def test_layered_build_passes_and_matches_single_plan(spark, small_dir):
    report = {r["table_name"]: (r["row_count"], r["status"]) for r in build.layered_build_run(spark, small_dir).collect()}
    assert [s for _, s in report.values()] == ["passed"] * 8
    direct = pipeline.mart_daily_overview(spark, small_dir).drop("updated_at")
    layered = build.built_layers(spark, small_dir)["mart_daily_overview"].drop("updated_at")
    assert direct.exceptAll(layered).count() == 0 and layered.exceptAll(direct).count() == 0
    assert report["mart_daily_overview"][0] == direct.count()


def test_layer_count_laws(spark, small_dir):
    c = reports.dq_layer_counts(spark, small_dir).first()
    assert c["raw_count"] == c["event_count"] and c["fact_count"] == c["summary_count"]


def test_quality_checks_pass_on_given_data(spark, small_dir):
    for frame in (reports.dq_unique(spark, small_dir), reports.dq_accepted(spark, small_dir),
                  reports.dq_relationship(spark, small_dir), reports.dq_assertions(spark, small_dir)):
        assert all(r["passed"] for r in frame.collect())


def test_event_ids_are_never_broadcast_by_reports(spark, small_dir):
    for report in (reports.dq_assertions, reports.orphan_trace):
        assert "BroadcastExchange" not in report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()


def test_refetch_drift_against_brute_force(spark, small_dir):
    import json
    from decimal import Decimal
    from vitalflow.sources.tables import read_table
    got = {(r["account_ref"], r["metric_date"], r["metric_name"]): (r["snapshot_count"], r["changed"])
           for r in reports.refetch_drift(spark, small_dir).collect() if r["metric_name"] == "steps_count"}
    snaps = {}
    for r in read_table(spark, small_dir, "raw_event").where("source_id = 'wearable_health'").collect():
        p = json.loads(r["payload_json"])
        d = p.get("data")
        if not isinstance(d, dict) or not isinstance(p.get("metric_date"), str):
            continue
        v = d.get("totalSteps")
        if v is None and isinstance(d.get("summary"), dict):
            v = d["summary"].get("steps")
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            continue
        import datetime as dt
        try:
            day = dt.date.fromisoformat(p["metric_date"])
        except ValueError:
            continue
        snaps.setdefault((p.get("account_ref"), day), []).append((p.get("fetched_at"), r["raw_id"], Decimal(str(v))))
    want = {}
    for (acct, day), vals in snaps.items():
        if len(vals) > 1:
            vals.sort(key=lambda x: x[1])
            want[(acct, day, "steps_count")] = len(vals)
    assert {k: v[0] for k, v in got.items() if k in want} == want


def test_metric_coverage_counts(spark, small_dir):
    cov = reports.metric_coverage_daily(spark, small_dir)
    ov = build.built_layers(spark, small_dir)["mart_daily_overview"]
    assert cov.agg(F.sum("account_count")).first()[0] == ov.count()
    assert cov.agg(F.sum("steps_count_accounts")).first()[0] == ov.where("steps_count IS NOT NULL").count()


def test_approx_distinct_within_allowed_error(spark, data_root):
    import os
    d = os.path.join(data_root, "sf0.01")
    keys = ["account_ref", "stat_date", "activity_type"]
    exact = pipeline.mart_activity_topic(spark, d).select(*keys, "route_covered_count", "gear_used_count")
    approx = pipeline.approx_topic_distinct(spark, d)
    rows = exact.join(approx, keys, "full").collect()
    assert rows and all(r["route_covered_est"] is not None and r["route_covered_count"] is not None for r in rows)
    for r in rows:
        for e, a in ((r["route_covered_count"], r["route_covered_est"]), (r["gear_used_count"], r["gear_used_est"])):
            assert (a == 0) if e == 0 else (abs(a - e) <= 1 if e < 20 else abs(a - e) <= 0.05 * e)
