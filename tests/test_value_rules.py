"""Values and payloads at the edge of their rules."""

import datetime as dt
import json

from pyspark.sql import functions as F
from vitalflow.functions.numeric import plain_decimal_text
from vitalflow.sources.tables import SCHEMAS

SENT = "2026-01-02T00:00:00+08:00"


def requests(spark, *rows):
    at = dt.datetime(2026, 1, 3, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(f"q{i}", "wearable_health", "key", occurred, payload, at) for i, (occurred, payload) in enumerate(rows)],
                                 SCHEMAS["ingest_request"])


def test_plain_decimals_only(spark):
    texts = ["12", "-1.5", "1e5", "12\n", "1x5", "", " 1"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i")
    values = [r.v for r in rows.select(F.expr(plain_decimal_text("t")).alias("v")).collect()]
    assert [None if v is None else float(v) for v in values] == [12.0, -1.5, None, None, None, None, None]
