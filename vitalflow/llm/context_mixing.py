"""Language-model scores by mixing what nested contexts predict.

A text is a sequence of words and an end.  The next word is predicted from its share of
the corpus and from the words that followed the preceding word.  A word's share leaves
room for new words, which are spelled byte by byte from the last 1, 2, 3 and 5 bytes
and from the whole word so far.

Each context adds its own prediction to that of the next shorter context.  The two are
added as weighted logarithms and scaled to sum to one, which is logistic mixing for more
than two outcomes.  The weight depends on a gate, how much the context has seen, and is
the one that codes the training text shortest when each occurrence is left out of its own
prediction.  All counts are tables keyed by hashed context, so they grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.staging import Staging, read_table
from vitalflow.llm.textarrays import LOWER, mix, slices, words

U = np.uint64
ORDERS = (1, 2, 3, 5)            # bytes of context within a word; the whole word so far comes last
MIX_WEIGHTS = (0.5, 0.75, 1.0)   # of a context's own prediction, the rest is the shorter context's
PRIOR = 4.0                      # occurrences that the shorter context's prediction counts for
GATES = 12
START, END = U(0x5851F42D4C957F2D), U(0x14057B7EF767814F)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each slice with their counts in training documents."""
    for batch in batches:
        learned = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
        for first, _, data, offsets in slices(batch.column(0), 4 << 20):
            starts, ends, rows, hashes = words(data, offsets)
            if not len(hashes):
                continue
            keys, at, kind = np.unique(hashes, return_index=True, return_inverse=True)
            times = np.bincount(kind, learned[first + rows], len(keys)).astype(np.int64)
            lengths = ends[at] - starts[at]
            bounds = np.concatenate(([0], np.cumsum(lengths)))
            place = np.arange(bounds[-1]) + np.repeat(starts[at] - bounds[:-1], lengths)
            text = pa.Array.from_buffers(pa.binary(), len(keys), [
                None, pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(LOWER[data[place]].tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), text, pa.array(times)], ["key", "word", "n"])


def count_words(docs: DataFrame, learned: str) -> DataFrame:
    """(key, word, n): every distinct lower-cased word, with its count in rows where `learned` holds."""
    pieces = docs.select("text", F.expr(learned)).mapInArrow(_count, "key long, word binary, n long")
    return pieces.groupBy("key").agg(F.min("word").alias("word"), F.sum("n").alias("n"))


def word_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of binary words end to end, each followed by a space as end mark, and their offsets."""
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    ends = offsets - offsets[0]
    out = np.full(len(data) + n, 32, np.uint8)
    out[np.arange(len(data)) + np.repeat(np.arange(n), np.diff(ends))] = data
    return out, ends + np.arange(n + 1)


def byte_contexts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Hashed context of every byte, for each order and for the whole word so far."""
    n = len(data)
    start = np.repeat(offsets[:-1], np.diff(offsets))
    at = np.arange(n) - start
    contexts = []
    for order in ORDERS:
        value = np.zeros(n, np.uint64)
        for back in range(1, order + 1):
            value[back:] = np.where(at[back:] >= back, value[back:] * U(257) + data[:-back] + U(1), value[back:])
        contexts.append(mix(value + U(order << 56)))
    codes = mix((data.astype(np.uint64) << U(32)) + at.astype(np.uint64) + U(3))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes)))
    return [*contexts, mix(total[:-1] - total[start] + U(1))]


def _next(contexts: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Key of a byte after its context."""
    return mix(contexts * U(0x9FB21C651E98DF25) + data + U(1))


def _spelling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes after their contexts of each order, with the number of known words that have them."""
    for batch in batches:
        for a in range(0, len(batch), 50_000):
            part = batch[a:a + 50_000]
            data, offsets = word_arrays(part.column(0))
            known = np.repeat(part.column(1).to_numpy() > 0, np.diff(offsets))
            shorter = data.astype(np.uint64)
            for order, context in enumerate(byte_contexts(data, offsets)):
                key, at, kind = np.unique(_next(context, data), return_index=True, return_inverse=True)
                n = np.bincount(kind, known, len(key)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), order, np.int32)), _signed(key), _signed(context[at]), _signed(shorter[at]), pa.array(n)],
                    ["level", "key", "context", "shorter", "n"])
                shorter = _next(context, data)


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key of each byte of each word after the whole word so far."""
    for batch in batches:
        for a in range(0, len(batch), 50_000):
            part = batch[a:a + 50_000]
            data, offsets = word_arrays(part.column(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part.column(0).to_numpy(), np.diff(offsets))), _signed(_next(byte_contexts(data, offsets)[-1], data))],
                ["word", "key"])


def _raised(n: Column | str, weight: float) -> Column:
    """Factor by which n occurrences after a context raise the shorter context's prediction."""
    n = F.expr(n) if isinstance(n, str) else n
    return F.when(n > 0, F.pow(PRIOR + n * F.exp(-F.col("low")), F.lit(weight))).otherwise(PRIOR ** weight)


def mix_in(rows: DataFrame, staging: Staging | None = None) -> DataFrame:
    """Adds `cost`, the natural logarithm of the mixed prediction, to (context, n, low, ...).

    There is one row for each outcome after a context; n: its training count; low: logarithm
    of the shorter context's prediction.  Outcomes without a row share what is left.  The
    result reads a table of contexts in `staging`.
    """
    chance, tries = F.exp("low"), range(len(MIX_WEIGHTS))
    sums = rows.where("n > 0").groupBy("context").agg(
        F.sum("n").alias("seen"), F.sum(chance).alias("listed"), F.sum(F.col("n") * F.log(PRIOR + (F.col("n") - 1) * F.exp(-F.col("low")))).alias("gain"),
        *[F.sum(chance * _raised("n", w)).alias(f"z{k}") for k, w in enumerate(MIX_WEIGHTS)],
        *[F.sum(F.col("n") * chance * (_raised("n", w) - _raised("n - 1", w))).alias(f"own{k}") for k, w in enumerate(MIX_WEIGHTS)])
    left = F.greatest(1 - F.col("listed"), F.lit(0.0))
    gate = F.least(F.floor(F.log2("seen")), F.lit(GATES - 1)).cast("int")
    sums = (staging or Staging(rows.sparkSession, "contexts")).write(sums.select(
        "context", "seen", "gain", gate.alias("gate"), *[(F.col(f"z{k}") + left * PRIOR ** w).alias(f"z{k}") for k, w in enumerate(MIX_WEIGHTS)],
        *[f"own{k}" for k in tries]))
    fits = sums.groupBy("gate").agg(*[
        F.sum(w * F.col("gain") - F.col("seen") * F.log(F.greatest(F.col(f"z{k}") - F.col(f"own{k}") / F.col("seen"), F.lit(1e-300)))).alias(f"f{k}")
        for k, w in enumerate(MIX_WEIGHTS)]).collect()
    best = {r.gate: max(tries, key=lambda k: r[f"f{k}"]) for r in fits}
    raised, scale = F.lit(None).cast("double"), F.lit(None).cast("double")
    for k, w in enumerate(MIX_WEIGHTS):
        chosen = F.col("gate").isin([g for g, b in best.items() if b == k])
        raised, scale = F.when(chosen, F.log(_raised("n", w))).otherwise(raised), F.when(chosen, F.log(f"z{k}")).otherwise(scale)
    sums = sums.select("context", "gate", scale.alias("scale"))
    return (rows.join(sums, "context", "left")
            .withColumn("cost", F.col("low") + F.coalesce(raised - F.col("scale"), F.lit(0.0))).drop("gate", "scale"))


def _priced(rows: DataFrame, staging: Staging, *columns: Column | str) -> DataFrame:
    """These columns of the mixed predictions, written; the table of contexts goes."""
    contexts = Staging(rows.sparkSession, "contexts")
    out = staging.write(mix_in(rows, contexts).select(*columns))
    contexts.clear()
    return out


def spell(vocabulary: DataFrame, staging: Staging) -> DataFrame:
    """(key, spelled): natural logarithm of the chance that a new word is spelled like this one."""
    counted = staging.write(
        vocabulary.select("word", "n").mapInArrow(_spelling, "level int, key long, context long, shorter long, n long")
        .groupBy("level", "key").agg(F.min("context").alias("context"), F.min("shorter").alias("shorter"), F.sum("n").alias("n")))
    costs = None
    for level in range(len(ORDERS) + 1):
        rows = counted.where(F.col("level") == level)
        rows = (rows.withColumn("low", F.lit(float(-np.log(256)))) if costs is None else
                rows.join(costs.select(F.col("key").alias("shorter"), F.col("cost").alias("low")), "shorter"))
        shorter, costs = costs, _priced(rows.select("key", "context", "n", "low"), staging, "key", "cost")
        if shorter is not None:
            staging.drop(shorter)
    staging.drop(counted)
    letters = vocabulary.select("key", "word").mapInArrow(_spelled, "word long, key long")
    spelled = staging.write(letters.join(costs, "key").groupBy(F.col("word").alias("key")).agg(F.sum("cost").alias("spelled")))
    staging.drop(costs)
    return spelled


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word and end of each document with the word before it."""
    for batch in batches:
        for first, end, data, offsets in slices(batch.column(2), 4 << 20):
            _, _, rows, hashes = words(data, offsets)
            stops = np.cumsum(np.bincount(rows, minlength=end - first) + 1) - 1
            symbols = np.full(len(hashes) + end - first, END)
            symbols[np.arange(len(hashes)) + rows] = hashes
            before = np.concatenate(([START], symbols[:-1]))
            before[stops[:-1] + 1] = START
            at = pa.array(np.repeat(np.arange(first, end), np.diff(stops, prepend=-1)))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), _signed(before), _signed(symbols)],
                                             ["doc_id", "held_out", "context", "key"])


def score_documents(docs: DataFrame, held_out: str = "crc32(cast(doc_id as string)) % 7 = 2") -> DataFrame:
    """Log-probability of every document under the mixed predictions and under smoothed word counts.

    Tokens are words `[^\\x20\\x09-\\x0D]+` with A-Z lower-cased, then one end.  Words are
    counted in documents for which `held_out` is false (or null).  A null or empty
    text has one token, the end.  Returns doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score and bits_per_byte.
    """
    spark, staging = docs.sparkSession, Staging(docs.sparkSession, "scoring")
    docs = docs.select("doc_id", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"), "text")
    vocabulary = staging.write(count_words(docs, "not held_out"))
    ends = docs.where("not held_out").count()
    total, kinds, once = vocabulary.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    new_word = max(once, 1) / max(total, 2)
    end = (ends + 1) / (total + ends + 2)
    share = F.when(F.col("n") > 0, F.log((1 - new_word) * F.col("n") / max(total, 1) + new_word * F.exp("spelled"))).otherwise(
        F.col("spelled") + float(np.log(new_word)))
    last = spark.range(1).select(F.lit(int(END.view(np.int64))).alias("key"), F.lit(ends).cast("long").alias("times"), F.lit(float(np.log(end))).alias("low"))
    spelled = spell(vocabulary, staging)
    single = staging.write(vocabulary.select("key", "n").join(spelled, "key")
                           .select("key", F.col("n").alias("times"), (share + float(np.log(1 - end))).alias("low")).union(last))
    staging.drop(vocabulary, spelled)
    total, kinds = total + ends, kinds + (ends > 0)

    tokens = docs.mapInArrow(_pairs, "doc_id long, held_out boolean, context long, key long")
    pairs = tokens.groupBy("context", "key").agg(F.count_if(~F.col("held_out")).alias("n"))
    pairs = staging.write(pairs.join(single, "key"))
    priced = _priced(pairs, staging, F.xxhash64("context", "key").alias("pair"), "times", "cost")
    staging.drop(pairs, single)

    scores = (tokens.select("doc_id", F.xxhash64("context", "key").alias("pair")).join(priced, "pair").groupBy("doc_id").agg(
        F.count("*").alias("n_tokens"), F.count_if(F.col("times") > 0).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        F.sum(F.log10((F.col("times") + 1) / F.lit(float(total + kinds + 1)))).alias("base_score"),
        (F.sum("cost") / float(np.log(10))).alias("score")))
    sizes = docs.groupBy("doc_id").agg(F.max("held_out").alias("held_out"), F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("n_bytes"))
    return (sizes.withColumnRenamed("doc_id", "id").join(scores, F.col("id").eqNullSafe(F.col("doc_id")))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score",
                    (-F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte")))


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, trained on those not held out."""
    return score_documents(read_table(spark, data_dir, "documents"))
