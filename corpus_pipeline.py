"""From raw documents to token ids: the stages a training corpus passes, in order.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is written and
read again as the next stage's documents.  All but the last return the columns of
documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm import byte_bpe
from vitalflow.llm.decontamination import without_leaks
from vitalflow.llm.jaccard_join import near_duplicates
from vitalflow.llm.line_dedup import dedup_lines
from vitalflow.llm.quality_rules import keep_good
from vitalflow.llm.staging import Staging, read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds."""
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return dedup_lines(docs).select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity 0.8.

    Rows with the same doc_id are one document and stay or go together; rows without one stay.
    """
    groups = near_duplicates(docs, size=5, percent=80)
    return docs.join(groups.where("not doc_id <=> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(docs, byte_bpe.Vocabulary(byte_bpe.read_ranks(path)))
    return encoded.select("row.doc_id", "row.lang", "row.source",
                          (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [("quality rules", quality), ("line dedup", lines), ("near duplicates", duplicates),
          ("benchmark decontamination", leaks), ("token ids", tokens)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    staging = Staging(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staging.write(stage(spark, docs, data_dir))
    return docs
