"""Business-time helpers.

The business zone is Asia/Shanghai, a fixed +08:00 offset without daylight
saving.  Conversions are done with epoch arithmetic so that results never
depend on the session time zone and stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_ZONE = "Asia/Shanghai"
BUSINESS_OFFSET_SECONDS = 8 * 3600
BUSINESS_OFFSET_TEXT = "+08:00"


def local_date_sql(ts_sql: str) -> str:
    """SQL: the business-zone calendar date of an instant."""
    return (f"date_from_unix_date(cast(floor((unix_micros({ts_sql}) / 1000000 + "
            f"{BUSINESS_OFFSET_SECONDS}) / 86400) as int))")


def local_date(ts: str) -> Column:
    return F.expr(local_date_sql(ts))


def business_midnight_sql(date_sql: str) -> str:
    """SQL: the instant of 00:00 business time on a date."""
    return f"timestamp_seconds(cast(unix_date({date_sql}) as bigint) * 86400 - {BUSINESS_OFFSET_SECONDS})"


def business_midnight(date_col: str) -> Column:
    return F.expr(business_midnight_sql(date_col))


def parse_instant_sql(text_sql: str) -> str:
    """SQL: ISO-8601 text to an instant; text without an offset is read as business time."""
    return (f"CASE WHEN ({text_sql}) RLIKE '(Z|z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$' "
            f"THEN try_cast(({text_sql}) AS timestamp) "
            f"WHEN nullif(trim({text_sql}), '') IS NOT NULL "
            f"THEN try_cast(concat(({text_sql}), '{BUSINESS_OFFSET_TEXT}') AS timestamp) END")


def strict_date_sql(text_sql: str) -> str:
    """SQL: a real YYYY-MM-DD date, else NULL (e.g. '2026-13-45')."""
    return (f"CASE WHEN ({text_sql}) RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' "
            f"THEN try_cast(({text_sql}) AS date) END")
