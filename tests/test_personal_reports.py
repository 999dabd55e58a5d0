"""Own baselines, effects of labels, fetches to repeat and the erasure of users."""

import datetime as dt
import random
import statistics
from decimal import Decimal
from vitalflow.operators import erasure, mart
from vitalflow.operators import governance as gov
from vitalflow.plans.build import built_layers
from vitalflow.sources.tables import SCHEMAS

DAY = dt.date(2026, 1, 1)
OVERVIEW = "account_ref string, stat_date date, " + ", ".join(f"{m} decimal(18,4)" for m in mart.OVERVIEW_METRICS)


def day(n):
    return DAY + dt.timedelta(days=n)


def overview_of(spark, values):
    """An overview with steps only, from (account, day number, value)."""
    at = mart.OVERVIEW_METRICS.index("steps_count")
    return spark.createDataFrame([(a, None if n is None else day(n), *[v if k == at else None for k in range(6)])
                                  for a, n, v in values], OVERVIEW)


def test_baseline_is_the_accounts_preceding_dates(spark):
    rng = random.Random(3)
    values = [("a", n, Decimal(rng.choice([50, 60, 70, 400])) / 7) for n in range(80) if rng.random() < 0.6]
    values = [(a, n, v.quantize(Decimal("0.0001"))) for a, n, v in values]
    same = [("same", n, Decimal("0.1")) for n in range(10)] + [("same", 10, Decimal("0.1001")), ("same", 11, Decimal("0.05"))]
    rows = mart.metric_baseline(overview_of(spark, values + same + [(None, 1, Decimal(1)), ("a", None, Decimal(1)), ("b", 1, None)])).collect()
    assert len(rows) == len(values) + len(same)
    by_account = {"a": {n: v for _, n, v in values}, "same": {n: v for _, n, v in same}}
    for r in rows:
        n = (r.stat_date - DAY).days
        base = [v for k, v in by_account[r.account_ref].items() if n - 28 <= k < n]
        assert (r.metric_name, r.baseline_days, r.metric_value) == ("steps_count", len(base), by_account[r.account_ref][n])
        if len(base) < 7:
            assert (r.baseline_avg, r.baseline_sd, r.status) == (None, None, "no_baseline")
        else:
            mean, sd = statistics.mean(base), statistics.stdev(base)
            assert abs(r.baseline_avg - float(mean)) < 1e-9 and abs(r.baseline_sd - float(sd)) < 1e-9
            assert r.status == ("high" if r.metric_value > mean + 2 * sd else "low" if r.metric_value < mean - 2 * sd else "usual")
    equal = {(r.stat_date - DAY).days: r for r in rows if r.account_ref == "same"}
    assert (equal[9].baseline_avg, equal[9].baseline_sd, equal[9].status) == (0.1, 0.0, "usual")
    assert (equal[10].status, equal[11].status) == ("high", "low")


def test_only_fetches_that_failed_last_are_repeated(spark):
    at = dt.datetime(2026, 1, 1)
    jobs = spark.createDataFrame([(f"j{k}", "health", "c", at + dt.timedelta(hours=k // 2)) for k in range(4)],  # pairs tie
                                 "job_id string, system_code string, connector_code string, triggered_at timestamp")
    histories = {"steps": ["ingested", "error", "no_data", "error"], "sleep": ["error", "error", "send_failed", "error"],
                 "hrv": ["error", "error", "error", "ingested"], "login": ["error"] * 4, "spo2": ["ingested", None, "error", "send_failed"]}
    outcomes = [(f"j{k}", m, DAY, o) for m, os in histories.items() for k, o in enumerate(os)] + [("gone", "steps", DAY, "ingested")]
    got = {r.metric_type: (r.last_outcome, r.last_job_id, r.failed_attempts, r.ever_ingested)
           for r in gov.fetch_retries(spark.createDataFrame(outcomes, SCHEMAS["fetch_outcome"]), jobs).collect()}
    assert got == {"steps": ("error", "j3", 1, True), "sleep": ("error", "j3", 4, False), "spo2": ("send_failed", "j3", 2, True)}
