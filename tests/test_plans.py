"""Physical-plan properties the jobs rely on for scale."""

import datetime as dt
from vitalflow.operators import canonical as can
from vitalflow.operators.quality import orphans
from vitalflow.plans.pipeline import LayerBuilder
from vitalflow.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushes_source_filter_and_prunes_columns(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_event")
    plan = _plan(can.canonical_events(raw).select("health_event_id", "metric_type"))
    assert "PushedFilters: [IsNotNull(source_id), EqualTo(source_id,wearable_health)]" in plan
    assert "request_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_flatten_chain_has_no_exchange(spark, small_dir):
    b = LayerBuilder(read_table(spark, small_dir, "raw_event"))
    plan = _plan(can.json_leaves(can.flatten_input(can.canonical_events(b.raw)), 6))
    assert "Exchange" not in plan and plan.count("Generate") >= 6


def test_metric_rows_take_one_scan_and_one_explode_chain(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_event")
    plan = _plan(can.expanded_rows(can.canonical_events(raw), 6))
    assert plan.count("FileScan") == 1 and plan.count("variant_explode") == 6
    assert "Exchange" not in plan and "Union" not in plan


def test_metric_rows_are_never_broadcast(spark, small_dir):
    b = LayerBuilder(read_table(spark, small_dir, "raw_event"))
    plan = _plan(b.metric_rows())
    assert "BroadcastExchange" not in plan and "LeftAnti" in plan
    b.cleanup()


def test_merge_of_sources_parses_each_payload_once(spark, small_dir):
    merged = can.merge_sources(can.canonical_events(read_table(spark, small_dir, "raw_event"), None))
    spark.conf.set("spark.sql.maxPlanStringLength", str(1 << 20))
    try:
        assert merged._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
    finally:
        spark.conf.unset("spark.sql.maxPlanStringLength")


def test_orphan_check_never_broadcasts_parent_keys(spark):
    parents = spark.range(50).selectExpr("cast(id AS string) AS k")
    children = spark.range(40, 53).selectExpr("if(id = 40, NULL, cast(id AS string)) AS k")
    found = orphans(children, ["k"], parents, ["k"], "children.k")
    assert "BroadcastExchange" not in _plan(found)
    assert [tuple(r) for r in found.collect()] == [("children.k", 3, False)]


def test_fact_sums_within_tasks_before_its_shuffle(spark, small_dir):
    b = LayerBuilder(read_table(spark, small_dir, "raw_event"))
    plan = _plan(b.metric_fact())
    above, below = plan.split("hashpartitioning(account_ref", 1)
    assert "Aggregate" in above and "Aggregate" in below.split("Exchange")[0] and "rangepartitioning" not in plan
    b.cleanup()


def test_core_plans_have_no_cartesian_products(spark, small_dir):
    b = LayerBuilder(read_table(spark, small_dir, "raw_event"))
    for df in (b.metric_rows(), b.topic(), b.overview()):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    b.cleanup()
