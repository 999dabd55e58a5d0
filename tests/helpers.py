import datetime as dt
import json

from vitalflow.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def raw_rows(spark, payloads, source="wearable_health"):
    """raw_event rows around given payload dicts (ids and times made up for the test)."""
    rows = []
    for i, p in enumerate(payloads):
        text = p if isinstance(p, str) else json.dumps(p)
        rows.append((f"00000000-0000-0000-0000-{i:012d}", source, f"x{i}",
                     dt.datetime(2026, 1, 1, 16, tzinfo=UTC), text, f"h{i}", f"q{i}",
                     dt.datetime(2026, 1, 2, tzinfo=UTC)))
    return spark.createDataFrame(rows, SCHEMAS["raw_event"])


def envelope(data, metric_type="user_summary", **extra):
    p = {"connector": "wearable_sync", "connector_version": "0.4.2", "account_ref": "aaaaaaaaaaaa",
         "metric_type": metric_type, "metric_date": "2026-01-02", "timezone": "Asia/Shanghai",
         "fetched_at": "2026-01-02T10:00:00+08:00", "api_method": "m", "data": data}
    p.update(extra)
    return p
