"""Joins whose keys may be very unevenly spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 1000


def join_uneven(rows: DataFrame, table: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of `rows` with `table`, which holds every key once and in `size` how many rows have it.

    Keys with more than a thousandth of all rows are fewer than a thousand: their side
    is broadcast and their rows stay where they are.  All others are shuffled by key.
    `size` is not part of the result.
    """
    least = (table.agg(F.sum(size)).first()[0] or 0) / SHARES
    heavy, light = table.where(F.col(size) > least).drop(size), table.where(F.col(size) <= least).drop(size)
    return rows.join(F.broadcast(heavy), key).union(
        rows.join(F.broadcast(heavy.select(key)), key, "left_anti").join(light, key))
