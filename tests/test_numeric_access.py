import datetime as dt
import random
from collections import deque
from decimal import Decimal

from pyspark.sql import functions as F

from vitalflow.functions.numeric import divide_round4, exact_mean4
from vitalflow.operators import access as acc
from vitalflow.sources.tables import SCHEMAS, read_table

UTC = dt.timezone.utc


def test_exact_mean_half_up(spark):
    df = spark.createDataFrame([(Decimal("1.0000"),), (Decimal("1.0001"),)], "x decimal(18,4)")
    assert df.agg(exact_mean4("x")).first()[0] == Decimal("1.0001")
    neg = spark.createDataFrame([(Decimal("-1.0000"),), (Decimal("-1.0001"),)], "x decimal(18,4)")
    assert neg.agg(exact_mean4("x")).first()[0] == Decimal("-1.0001")
    empty = spark.createDataFrame([(None,)], "x decimal(18,4)")
    assert empty.agg(exact_mean4("x")).first()[0] is None


def test_divide_round(spark):
    df = spark.createDataFrame([(Decimal("25200.0000"),), (Decimal("0.0030"),)], "x decimal(18,4)")
    got = [r[0] for r in df.select(divide_round4("x", 60)).collect()]
    assert got == [Decimal("420.0000"), Decimal("0.0001")]


def _brute(hits, limit, window):
    out, live = {}, {}
    for key, t in sorted(hits, key=lambda h: (h[0], h[1])):
        q = live.setdefault(key, deque())
        while q and q[0] <= t - window:
            q.popleft()
        ok = len(q) < limit
        if ok:
            q.append(t)
        a = out.setdefault((key, t), [0, 0])
        a[0] += 1
        a[1] += int(ok)
    return out


def _log(spark, hits):
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [(base + dt.timedelta(seconds=t), k[0], k[1], None) for k, t in hits]
    return spark.createDataFrame(rows, SCHEMAS["access_log"]), base


def test_rate_limit_example(spark):
    log, _ = _log(spark, [(("auth.login", "ip1"), t) for t in (0, 10, 20, 60, 65)])
    got = sorted((r["hit_at"], r["accepted"]) for r in acc.rate_limit_decisions(log, 2, 60).collect())
    assert [a for _, a in got] == [1, 1, 0, 1, 0]


def test_rate_limit_matches_brute_force(spark):
    rng = random.Random(7)
    hits = []
    for _ in range(600):
        key = ("auth.login", f"ip{rng.randint(0, 3)}")
        hits.append((key, rng.choice([rng.randint(0, 400), rng.randint(0, 3) * 200000])))
    hits += [(("auth.refresh", "hot"), 100)] * 7  # repeated instant
    log, base = _log(spark, hits)
    for limit, window in ((3, 60), (2, 86400)):
        want = _brute(hits, limit, window)
        got = {((r["action"], r["ip"]), int((r["hit_at"].replace(tzinfo=UTC) - base).total_seconds())):
               [r["hits"], r["accepted"]] for r in acc.rate_limit_decisions(log, limit, window).collect()}
        assert got == want


def test_rate_limit_on_access_log(spark, small_dir):
    log = read_table(spark, small_dir, "access_log")
    out = acc.rate_limit_decisions(log).agg(F.sum("hits")).first()[0]
    assert out == log.count()


def test_session_expiring_at_as_of_is_expired(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=UTC)
    users = spark.createDataFrame([("u1", "e", "p", "active", True, t, t)], SCHEMAS["user_account"])
    sessions = spark.createDataFrame([("s1", "u1", "h", t, None, t - dt.timedelta(days=1)),
                                      ("s2", "u9", "h", t, None, t - dt.timedelta(days=1))], SCHEMAS["user_session"])
    got = {r["session_id"]: r["state"] for r in acc.session_state(sessions, users, t).collect()}
    assert got == {"s1": "expired", "s2": "not_found"}
