"""Exact decimal arithmetic on decimal(18,4) measures.

Spark's avg() over decimals widens the scale and rounds once, and a second
round() to 4 places can then round twice.  Means here are computed from the
exact scaled-integer sum instead: with S = sum(x * 10^4) and n = count(x),
the mean rounded half away from zero is sign(S) * floor((2|S| + n) / 2n) / 10^4.
Everything stays inside JVM expressions, so partial (map-side) aggregation
and whole-stage code generation still apply.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = "decimal(18,4)"
# A plain decimal written as text: optional minus, digits, optional fraction.  The last part
# allows no further character; "$" would let a line end pass.
PLAIN_DECIMAL_RE = "^-?[0-9]+([.][0-9]+)?(?![^0]|0)"


def _half_up_quotient(s: str, n: str) -> str:
    """SQL for round_half_away(s / n) with s, n exact integers (n > 0)."""
    return (f"(CASE WHEN ({s}) < 0 THEN -((-({s}) * 2 + ({n})) div (({n}) * 2)) "
            f"ELSE (({s}) * 2 + ({n})) div (({n}) * 2) END)")


def exact_mean4(col_name: str) -> Column:
    """Aggregate: exact mean of a decimal(18,4) column rounded half up to 4 places."""
    s = f"sum(cast(`{col_name}` * 10000 as decimal(38,0)))"
    n = f"count(`{col_name}`)"
    q = _half_up_quotient(s, n)
    return F.expr(f"CASE WHEN {n} = 0 THEN NULL "
                  f"ELSE cast(cast({q} as decimal(20,0)) * 0.0001BD as {DECIMAL}) END")


def mean4_of_sum(sum_sql: str, count_sql: str) -> Column:
    """Row-wise: the mean of values with a given exact decimal sum and count, rounded half up to 4 places."""
    q = _half_up_quotient(f"cast(({sum_sql}) * 10000 as decimal(38,0))", f"({count_sql})")
    return F.expr(f"CASE WHEN ({count_sql}) > 0 THEN cast(cast({q} as decimal(20,0)) * 0.0001BD as {DECIMAL}) END")


def divide_round4(col_sql: str, divisor: int) -> Column:
    """Row-wise: a decimal(18,4) value divided by an integer, rounded half up to 4 places."""
    u = f"cast(({col_sql}) * 10000 as decimal(38,0))"
    q = _half_up_quotient(u, str(divisor))
    return F.expr(f"CASE WHEN ({col_sql}) IS NULL THEN NULL "
                  f"ELSE cast(cast({q} as decimal(20,0)) * 0.0001BD as {DECIMAL}) END")


def plain_decimal_text(col_sql: str) -> str:
    """SQL: text holding a plain decimal (no exponent, no spaces) as decimal(18,4), else NULL."""
    return (f"CASE WHEN ({col_sql}) RLIKE '{PLAIN_DECIMAL_RE}' "
            f"THEN try_cast(({col_sql}) AS {DECIMAL}) END")


def finite_decimal_text(col_sql: str) -> str:
    """SQL: text holding any finite decimal (sign, fraction, exponent, outer spaces) as decimal(18,4).

    try_cast already rejects 'NaN', 'Infinity' and the empty string.
    """
    return (f"CASE WHEN trim({col_sql}) RLIKE '^[+-]?([0-9]+\\\\.?[0-9]*|\\\\.[0-9]+)([eE][+-]?[0-9]+)?$' "
            f"THEN try_cast(trim({col_sql}) AS {DECIMAL}) END")
