"""Shared DataFrame building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSION_BROADCAST_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for a dimension only after checking its size (a bounded count).

    Above the bound the plain DataFrame is returned and Spark plans a shuffle join
    (adaptive execution may still switch to broadcast at run time from real sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def global_position(df: DataFrame, order: list, materialise_at: str) -> DataFrame:
    """Add `position`, the 1-based rank of each row in a total order, without a single-task window.

    Rows are range-partitioned and sorted, tagged with monotonically_increasing_id
    (partition id in the upper bits, row index in the lower 33 bits), and written
    once so both passes see the same layout.  Per-partition counts (one row per
    partition, so a bounded broadcast) give each partition's starting offset.
    """
    from vitalflow.plans.storage import write_table

    tagged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_rid", F.monotonically_increasing_id()))
    tagged = write_table(tagged, materialise_at)
    tagged = (tagged.withColumn("_pid", F.shiftrightunsigned("_rid", 33))
              .withColumn("_local", F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    return (tagged.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn("position", (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
            .drop("_rid", "_pid", "_local", "_offset"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that arrived in fewer partitions than the cluster has cores.

    Parsing JSON is CPU-heavy per row; a small table stored as one or two row
    groups would otherwise be parsed by one or two tasks.  Large inputs already
    have at least as many splits as cores and are returned unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
