"""Drops lines that an earlier document already holds.

Two Bloom filters record the hashes of line keys seen in at least one and in at least
two documents.  Only lines that the second filter suspects are shuffled, as 128-bit
digests, to confirm the repeat exactly and to find the document that keeps the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.bit_filter import contains, seen
from vitalflow.llm.staging import read_table

SPACES = b" \t\n\x0b\x0c\r"
MIN_CHARS = 10
ROWS = 500


def line_keys(text: str | None, min_chars: int) -> Iterator[bytes | None]:
    """Digest of each line's key; None for lines too short to count as repeats."""
    for line in (text or "").encode().split(b"\n"):
        key = line.strip(SPACES).lower()  # lower-cases A-Z only, as these are bytes
        if len(key) < min_chars or not key.isascii() and len(key.decode()) < min_chars:
            yield None
        else:
            yield xxhash.xxh3_128_digest(key)


def _hashes(keys: set[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(row, n_lines, n_dropped, kept): each row whole, with its text less repeated lines.

    A text is split at \\n (null or empty: one empty line).  A line's key is the line
    without ASCII white space at its ends, A-Z lower-cased.  Keys of at least `min_chars`
    characters that are in two or more documents stay only in the smallest doc_id that
    holds them, there as often as they occur.  Rows with the same doc_id are one
    document; rows with a null doc_id neither lose lines nor make others lose any.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.where("doc_id is not null").select("doc_id", "text")

    def of_batch(batch):
        for at in range(0, len(batch), ROWS):
            found = [_hashes({k for k in line_keys(t, min_chars) if k}) for t in batch.column(0)[at:at + ROWS].to_pylist()]
            yield np.concatenate(found)

    twice = sc.broadcast(seen(texts.select("text"), of_batch)[1])

    def suspects(batches):
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                ids, keys = [], []
                for i, text in enumerate(batch.column(1)[at:at + ROWS].to_pylist()):
                    own = list({k for k in line_keys(text, min_chars) if k})
                    if own:
                        again = np.flatnonzero(contains(twice.value, np.frombuffer(b"".join(own), np.uint64)[::2]))
                        ids += [at + i] * len(again)
                        keys += [own[j] for j in again]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(ids, pa.int64())), pa.array(keys, pa.binary())],
                                                 ["doc_id", "line"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    suspected = texts.mapInArrow(suspects, f"doc_id {id_type}, line binary")
    first = suspected.groupBy("line").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")).where("keeper < last")
    drops = (suspected.join(first, "line").where("doc_id > keeper")
             .groupBy("doc_id").agg(F.collect_set("line").alias("lines")).withColumnRenamed("doc_id", "drop_id"))

    rows = docs.select(F.struct("*").alias("row"))
    both = rows.join(drops, F.col("row.doc_id") == F.col("drop_id"), "left").select("row", "lines")

    def drop(batches):
        for batch in batches:
            texts = batch.column(0).field("text")
            for at in range(0, len(batch), ROWS):
                kept, n_lines, n_dropped = [], [], []
                for text, lines in zip(texts[at:at + ROWS].to_pylist(), batch.column(1)[at:at + ROWS].to_pylist()):
                    parts = (text or "").split("\n")
                    n_lines.append(len(parts))
                    if lines:
                        lines = set(lines)
                        parts = [p for p, k in zip(parts, line_keys(text, min_chars)) if k not in lines]
                    n_dropped.append(n_lines[-1] - len(parts))
                    kept.append("\n".join(parts))
                yield pa.RecordBatch.from_arrays([batch.column(0)[at:at + ROWS], pa.array(n_lines), pa.array(n_dropped), pa.array(kept)],
                                                 ["row", "n_lines", "n_dropped", "kept"])

    return both.mapInArrow(drop, f"row {rows.schema['row'].dataType.simpleString()}, n_lines long, n_dropped long, kept string")


def dedup_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document, with a digest of what is kept."""
    return dedup_lines(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
