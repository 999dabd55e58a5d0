"""Writing result tables.

Tables are Parquet folders, optionally partitioned by a date column.  A full
refresh replaces the folder; a range refresh uses dynamic partition overwrite
so that only the partitions present in the new data are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: str | None = None,
                mode: str = "overwrite", dynamic: bool = False) -> DataFrame:
    """Write `df` to `path` and return the written table read back with the same schema.

    Partitioned tables get a few files per partition: rows are first gathered by partition,
    where adaptive execution joins small ones and splits large ones by size.
    """
    columns, schema = df.columns, df.schema
    writer = (df.hint("rebalance", partition_by) if partition_by else df).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return read_written(df.sparkSession, path, schema).select(*columns)


def replace_dates(df: DataFrame, path: str, date_column: str, dates: list) -> None:
    """Replace the partitions of `dates` by the rows of `df`; a date without rows ends up empty."""
    df.hint("rebalance", date_column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date_column).parquet(path)
    filled = {r[0] for r in df.select(date_column).distinct().collect()}  # bounded by the calendar
    for date in set(dates) - filled:
        name = "__HIVE_DEFAULT_PARTITION__" if date is None else date.isoformat()
        df.drop(date_column).limit(0).write.mode("overwrite").parquet(f"{path}/{date_column}={name}")


def read_written(spark, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)

