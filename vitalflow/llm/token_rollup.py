"""Token totals by source, language and tokenizer version, kept up to date from changes.

A ledger holds signed entries: an added document counts +1 document and +n tokens, a
removed one the same with minus signs, a revised one both.  Totals are plain sums of
entries, so a batch of changes is folded in without reading any other text.  Each batch
also keeps the sums of its entries, and totals add up only those.  A batch is committed
under its name in one rename-free step: it counts once the success mark of its sums,
written last, is there, and committing a name again changes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.byte_bpe import Vocabulary, encode
from vitalflow.llm.staging import Staging

KEYS = ("source", "lang", "version")
ENTRY = "doc_id long, source string, lang string, version string, documents long, tokens long, batch string"
SUMS = "source string, lang string, version string, documents long, tokens long, batch string"


class TokenLedger:
    """Signed token counts in a folder of batches; the folder must be shared by all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _done(self, batch: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/sums/batch={batch}/_SUCCESS")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def _committed(self, kind: str, schema: str) -> DataFrame:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/sums")
        store = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName()[6:] for s in store.listStatus(root)] if store.exists(root) else []
        paths = [f"{self.folder}/{kind}/batch={n}" for n in names if self._done(n)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.folder}/{kind}").parquet(*paths)

    def entries(self) -> DataFrame:
        """All entries of committed batches."""
        return self._committed("entries", ENTRY)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Folds in changes (op, doc_id, source, lang, version, tokens, seq); False if `batch` was committed before.

        op is insert, delete or revise.  Whatever the ledger holds of a changed document
        and version is taken back; inserts and revisions then add the new count.  So an
        insert of a known document replaces it and a delete of an unknown one does
        nothing.  Of several changes to one document and version the last one by seq
        counts, an ascending number or time.  A null doc_id cannot be changed later: each
        such insert is simply added.
        """
        if not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError(f"not a batch name: {batch!r}")
        if self._done(batch):
            return False
        changes = Staging(self.spark, "changes").write(changes)  # read three times, counted once
        named = changes.where("doc_id is not null")
        latest = named.groupBy("doc_id", "version").agg(
            F.max(F.struct("seq", (F.col("op") != "delete").alias("stays"), "tokens", "source", "lang")).alias("c"))
        added = (latest.where("c.stays").select("doc_id", "c.source", "c.lang", "version", "c.tokens")
                 .union(changes.where("doc_id is null and op != 'delete'").select("doc_id", "source", "lang", "version", "tokens"))
                 .selectExpr("doc_id", "source", "lang", "version", "1L documents", "coalesce(tokens, 0L) tokens"))
        held = (self.entries().join(latest.select("doc_id", F.col("version").alias("v")), "doc_id")
                .where("version <=> v").groupBy("doc_id", *KEYS)
                .agg((-F.sum("documents")).alias("documents"), (-F.sum("tokens")).alias("tokens"))
                .where("documents != 0 or tokens != 0"))
        entries = f"{self.folder}/entries/batch={batch}"
        added.unionByName(held).write.mode("overwrite").parquet(entries)
        (self.spark.read.schema(ENTRY).parquet(entries).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
         .write.mode("overwrite").parquet(f"{self.folder}/sums/batch={batch}"))
        return True

    def totals(self) -> DataFrame:
        """(source, lang, version, documents, tokens) as of the last commit."""
        return (self._committed("sums", SUMS).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents != 0 or tokens != 0"))


def token_changes(docs: DataFrame, vocabulary: Vocabulary, version: str, op: Column | str = "insert", seq: int = 0) -> DataFrame:
    """Changes that carry the token count of each document; a null or empty text has 0 tokens."""
    counted = encode(docs.select("doc_id", "source", "lang", "text"), vocabulary)
    return counted.select((F.lit(op) if isinstance(op, str) else op).alias("op"), "row.doc_id", "row.source", "row.lang",
                          F.lit(version).alias("version"), (F.octet_length("ids") / 4).cast("long").alias("tokens"),
                          F.lit(seq).cast("long").alias("seq"))
