"""Column expressions over parsed JSON (Spark VARIANT values).

Payloads are parsed once with try_parse_json and then read with variant path
functions, which run inside the JVM without re-parsing text per field.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

NUMBER_TYPES_RE = "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """An object with a repeated key parses to its last value, as in a jsonb column, instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def var_at(v: str, path: str) -> str:
    """SQL: the JSON value at a path (SQL NULL when the path is absent)."""
    return f"try_variant_get({v}, '{path}')"


def text_at(v: str, path: str) -> str:
    """SQL: the value at a path as text (strings decoded; other scalars rendered)."""
    return f"try_variant_get({v}, '{path}', 'string')"


def is_number_sql(v_sql: str) -> str:
    return f"(schema_of_variant({v_sql}) RLIKE '{NUMBER_TYPES_RE}')"


def is_string_sql(v_sql: str) -> str:
    return f"(schema_of_variant({v_sql}) = 'STRING')"


def json_depth_sql(text_sql: str) -> str:
    """SQL: nesting depth of JSON text (0 for a scalar), ignoring brackets inside strings."""
    no_strings = f"regexp_replace({text_sql}, '\"[^\"\\\\\\\\]*+(?:\\\\\\\\.[^\"\\\\\\\\]*+)*+\"', '')"
    brackets = f"regexp_replace({no_strings}, '[^\\\\[\\\\]{{}}]', '')"
    step = "CASE WHEN c = '[' OR c = '{' THEN 1 WHEN c = ']' OR c = '}' THEN -1 ELSE 0 END"
    return (f"aggregate(split({brackets}, ''), named_struct('d', 0, 'm', 0), "
            f"(acc, c) -> named_struct('d', acc.d + {step}, 'm', greatest(acc.m, acc.d + {step})), "
            f"acc -> acc.m)")


# Leading/trailing white space as Python's str.strip() sees it (Unicode spaces and the
# ASCII separators \x1c-\x1f), for rules written as "trim" over user-entered text.
STRIP_WS_RE = "(?U)^[\\\\s\\\\x1c-\\\\x1f]+|[\\\\s\\\\x1c-\\\\x1f]+$"


def strip_ws_sql(text_sql: str) -> str:
    return f"regexp_replace({text_sql}, '{STRIP_WS_RE}', '')"
