"""Finds documents that contain passages of a benchmark.

Documents and items are compared as five-word shingles of lower-case letters and
digits.  Every shingle that a document shares with an item places a window of the item's
length in the document.
Windows and items get 64-bit SimHashes, which are looked up in 22 blocks: fingerprints
at a distance of at most 21 agree in one block at least.  Pairs within that distance are
verified by the exact similarity of their shingles, weighted by how often they occur.
All of it is SQL; texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.staging import Staging, read_table

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 21
BROADCAST_SHINGLES = 200_000    # more benchmark shingles than this are joined by a shuffle

WORDS = r"filter(split(lower(text), '[^\\p{L}\\p{N}]+'), w -> w != '')"
SHINGLES = ("transform(slice(words, 1, greatest(size(words) - 4, 0)), "
            "(w, i) -> xxhash64(w, words[i + 1], words[i + 2], words[i + 3], words[i + 4]))")
SIMHASH = ("aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(2 * aggregate(window, 0, (n, h) -> "
           "n + cast(shiftrightunsigned(h, b) & 1L as int)) > size(window), shiftleft(1L, b), 0L))")
BLOCKS = f"transform(sequence(0, {RADIUS}), k -> struct(k as block, shiftrightunsigned(fingerprint, 3 * k) & 7L as value))"
COMMON = ("aggregate(array_distinct(window), 0, (n, h) -> n + least(size(filter(window, x -> x = h)), "
          "size(filter(item, x -> x = h))))")


def shingled(texts: DataFrame) -> DataFrame:
    """Adds `shingles`, the hashes of a text's five-word shingles in order; fewer words have none."""
    return texts.selectExpr("*", f"{WORDS} as words").selectExpr("*", f"{SHINGLES} as shingles").drop("words", "text")


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, start_word, n_words, similarity): the best window of each item in each document.

    docs: doc_id, text; benchmark: item_id, text.  Only pairs at or above `similarity`
    are returned, so clean documents have no row.  Null, empty and shorter than
    five-word texts and items match nothing; repeated rows count as one.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "leaks")
    items = staging.write(shingled(benchmark.select("item_id", "text").distinct())).where("size(shingles) > 0")
    index = items.selectExpr("item_id", "size(shingles) as length", "posexplode(shingles) as (offset, shingle)")
    # The outer form infers no filter; one on shingles would be pushed down and split texts again for every word.
    suspects = shingled(docs.select("doc_id", "text")).selectExpr("doc_id", "shingles", "posexplode_outer(shingles) as (at, shingle)")
    if index.count() <= BROADCAST_SHINGLES:
        index = F.broadcast(index)
    windows = (suspects.join(index, "shingle")
               .selectExpr("doc_id", "item_id", "length", "shingles",
                           "greatest(least(at - offset, size(shingles) - length), 0) as start")
               .selectExpr("doc_id", "item_id", "start", "slice(shingles, start + 1, length) as window")
               .withColumn("window_id", F.expr("xxhash64(window)")))
    windows = staging.write(windows.dropDuplicates(["doc_id", "item_id", "start", "window_id"]))

    # A passage that many documents share is compared once.
    texts = windows.select("item_id", "window_id", "window").dropDuplicates(["item_id", "window_id"])
    marked = texts.withColumn("fingerprint", F.expr(SIMHASH))
    known = (items.selectExpr("item_id", "shingles as item", "shingles as window")
             .selectExpr("item_id", "item", f"{SIMHASH} as fingerprint"))
    near = (marked.selectExpr("item_id", "window_id", "fingerprint", f"inline({BLOCKS})")
            .join(known.selectExpr("item_id", "fingerprint as item_fingerprint", f"inline({BLOCKS})"), ["item_id", "block", "value"])
            .where(f"bit_count(fingerprint ^ item_fingerprint) <= {RADIUS}").select("item_id", "window_id").distinct())
    verified = (near.join(texts, ["item_id", "window_id"]).join(items.selectExpr("item_id", "shingles as item"), "item_id")
                .selectExpr("item_id", "window_id", "size(window) + size(item) as total", f"{COMMON} as common")
                .selectExpr("item_id", "window_id", "common / (total - common) as similarity")
                .where(f"similarity >= {similarity}"))
    return (windows.selectExpr("doc_id", "item_id", "start", "window_id", f"size(window) + {SHINGLE - 1} as n_words")
            .join(verified, ["item_id", "window_id"]).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_words")).alias("best"))
            .selectExpr("doc_id", "item_id", "-best.before as start_word", "best.n_words", "best.similarity"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    leaks = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")


def corpus_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the documents of the corpus."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
