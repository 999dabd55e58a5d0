"""Declarative data-quality checks; each check is one aggregate job over a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column: null_count, passed. All columns counted in a single pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return (agg.select(F.expr(f"stack({len(columns)}, {stack}) AS (column_name, null_count)"))
            .select(F.lit(table).alias("table_name"), "column_name", F.col("null_count").cast("bigint"),
                    (F.col("null_count") == 0).alias("passed")))


def duplicate_keys(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Number of key values held by more than one row (nulls compare equal)."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return dup.agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_keys")).select(
        F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "duplicate_keys",
        (F.col("duplicate_keys") == 0).alias("passed"))


def unaccepted_values(df: DataFrame, table: str, column: str, accepted: list[str]) -> DataFrame:
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
    return bad.agg(F.count(F.lit(1)).cast("bigint").alias("bad_count"),
                   F.array_sort(F.collect_set(column)).alias("bad_values")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "bad_count", "bad_values",
        (F.col("bad_count") == 0).alias("passed"))


def orphans(child: DataFrame, child_cols: list[str], parent: DataFrame, parent_cols: list[str],
            label: str) -> DataFrame:
    """Child rows (non-null keys) without a parent row."""
    c = child.select([F.col(a).alias(f"_k{i}") for i, a in enumerate(child_cols)])
    for i in range(len(child_cols)):
        c = c.where(F.col(f"_k{i}").isNotNull())
    # Keys shrink a lot when compressed, so Spark would take those of a large table for few and send them to the driver.
    p = parent.select([F.col(a).alias(f"_k{i}") for i, a in enumerate(parent_cols)]).distinct().hint("merge")
    missing = c.join(p, [f"_k{i}" for i in range(len(child_cols))], "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("bigint").alias("orphan_count")).select(
        F.lit(label).alias("child"), "orphan_count", (F.col("orphan_count") == 0).alias("passed"))


def null_profile(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return (agg.select("_rows", F.expr(f"stack({len(columns)}, {stack}) AS (column_name, null_count)"))
            .select(F.lit(table).alias("table_name"), "column_name", F.col("_rows").cast("bigint").alias("row_count"),
                    F.col("null_count").cast("bigint"),
                    F.when(F.col("_rows") > 0, F.col("null_count") / F.col("_rows")).cast("double").alias("null_rate")))
