"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalflow.session import new_run_dir, remove_own_folder


# While a table is written: what a Python worker gets at once is bounded in bytes, as rows may be long
# texts or sets, and shuffle files go when the table is complete, as nothing reads them again.
WHILE_WRITING = {"spark.sql.execution.arrow.maxBytesPerBatch": "16m",
                 "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class Staging:
    """Writes intermediate tables of one run to shared storage and reads them back.

    A written table cuts the lineage: a lost executor costs a read, not a
    recomputation of everything before.  `drop` removes tables of this run only.
    """

    def __init__(self, spark: SparkSession, kind: str):
        self.spark, self.root, self.count = spark, new_run_dir(spark, kind), 0
        self.paths: dict[int, str] = {}

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/t{self.count}"
        self.count += 1
        schema = df.schema
        before = {name: self.spark.conf.get(name) for name in WHILE_WRITING}
        for name, value in WHILE_WRITING.items():
            self.spark.conf.set(name, value)
        try:
            df.write.parquet(path)
        finally:
            for name, value in before.items():
                self.spark.conf.set(name, value)
        out = self.spark.read.schema(schema).parquet(path)
        self.paths[id(out)] = path
        out._staged_path = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        for t in tables:
            remove_own_folder(self.spark, t._staged_path)

    def clear(self) -> None:
        """Removes all tables of this run."""
        remove_own_folder(self.spark, self.root)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table: the Parquet file or folder `<name>.parquet` in `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
