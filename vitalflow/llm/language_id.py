"""Language of each text, by multinomial naive Bayes over hashed character n-grams.

Labelled documents give counts of hashed runs of one to three characters for each
language.  Their logarithms form one matrix of bounded size, which is broadcast; a batch
of texts is scored by adding up the matrix rows of the n-grams that it holds.

A-Z count as a-z, and ASCII characters that are no letters as a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.staging import read_table
from vitalflow.llm.textarrays import slices

U = np.uint64
ORDERS = (1, 2, 3)
BUCKETS = 1 << 16          # hashed n-grams told apart
MOST_CELLS = 1 << 24       # languages times buckets: 128 MB as broadcast
FEWEST_BUCKETS = 1 << 10
SMOOTHING = 0.1
BLOCK = 1 << 20            # bytes looked at together, within long texts too

LETTERS = np.full(256, 32, np.uint8)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


@dataclass
class Model:
    """Languages in order, log-probability of every n-gram bucket in each (a row), and log share of each."""
    languages: list[str]
    chances: np.ndarray
    priors: np.ndarray


def character_ngrams(column: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, starts, found): buckets of the character n-grams of some rows, and where each row's begin.

    Long texts come in blocks; n-grams never cross rows.
    """
    shift = U(64 - buckets.bit_length() + 1)
    for first, _, data, offsets in slices(column, BLOCK):
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        bounds = np.searchsorted(starts, offsets)
        for at in range(0, len(starts), BLOCK):
            chars = starts[at:at + BLOCK + max(ORDERS) - 1]
            code = LETTERS[data[chars]].astype(np.uint64)
            wide = np.flatnonzero(data[chars] >= 0xC0)
            for k in (1, 2, 3):  # the other bytes of characters beyond ASCII
                wide = wide[chars[wide] + k < len(data)]
                wide = wide[(data[chars[wide] + k] & 0xC0) == 0x80]
                code[wide] = code[wide] * U(256) + data[chars[wide] + k]
            run = np.zeros(len(code), np.uint64)
            for order in range(1, max(ORDERS) + 1):
                run = (run[:len(code) - order + 1] + code[order - 1:]) * U(0x9E3779B97F4A7C15 + 2 * order)
                if order in ORDERS:
                    ends = np.clip(bounds[1:] - at - order + 1, 0, min(BLOCK, len(run)))
                    begins = np.clip(bounds[:-1] - at, 0, ends)
                    rows = np.flatnonzero(ends > begins)
                    if len(rows):
                        inside = np.ones(ends[rows[-1]], bool)
                        inside[:begins[rows[0]]] = False
                        for back in range(1, order):  # those that begin in one row and end in another
                            cut = bounds[1:-1] - at - back
                            inside[cut[(cut >= 0) & (cut < len(inside))]] = False
                        found = (run[:len(inside)][inside] >> shift).astype(np.int64)
                        lengths = (ends - begins)[rows]
                        yield first + rows, np.cumsum(lengths) - lengths, found


def train(docs: DataFrame, learned: str = "true") -> Model:
    """Learns from `text` and `lang` of the rows where `learned` holds; null languages teach nothing."""
    known = docs.where(F.expr(learned) & F.col("lang").isNotNull()).select("lang", "text")
    shares = sorted((r.lang, r.n) for r in known.groupBy("lang").agg(F.count("*").alias("n")).limit(MOST_CELLS // FEWEST_BUCKETS + 1).collect())
    if len(shares) * FEWEST_BUCKETS > MOST_CELLS:
        raise ValueError("lang holds too many values to be languages")
    languages = [lang for lang, _ in shares]
    buckets = min(BUCKETS, 1 << (MOST_CELLS // max(1, len(languages))).bit_length() - 1)
    number = {lang: k for k, lang in enumerate(languages)}

    def count(batches):
        total = np.zeros(len(languages) * buckets, np.int64)
        for batch in batches:
            langs = np.array([number[x] for x in batch.column(0).to_pylist()], np.int64)
            for rows, starts, found in character_ngrams(batch.column(1), buckets):
                lengths = np.diff(starts, append=len(found))
                np.add.at(total, np.repeat(langs[rows] * buckets, lengths) + found, 1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    counts = np.full(len(languages) * buckets, SMOOTHING)
    if languages:
        sums = known.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts[sums["cell"].to_numpy()] += sums["n"].to_numpy()
    counts = counts.reshape(len(languages), buckets)
    chances = np.log(counts / counts.sum(1, keepdims=True))
    priors = np.log(np.array([n for _, n in shares], float) / max(1, sum(n for _, n in shares)))
    return Model(languages, chances, priors)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """(row, lang_pred, score): each row whole, its likeliest language and the chance of that.

    A text that is null, empty or without a letter is `und` with score 0, and so is every
    text if the model knows no language.  Of equally likely languages the first by name
    is taken.  Every n-gram counts by 1/3, as each character lies in n-grams of three
    lengths.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))

    def score(batches):
        model = held.value
        for batch in batches:
            total = np.tile(model.priors, (len(batch), 1))
            for at, starts, found in character_ngrams(batch.column(0).field("text"), model.chances.shape[1]) if model.languages else ():
                for k, chances in enumerate(model.chances):
                    total[at, k] += np.add.reduceat(chances[found], starts) / len(ORDERS)
            some = batch.column(1).to_numpy(zero_copy_only=False) & bool(model.languages)
            names, sure = np.full(len(batch), "und", object), np.zeros(len(batch))
            if some.any():
                best = total[some].argmax(1)
                names[some] = np.array(model.languages, object)[best]
                sure[some] = 1 / np.exp(total[some] - total[some].max(1, keepdims=True)).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(sure)], ["row", "lang_pred", "score"])

    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")


def corpus_languages(spark: SparkSession, data_dir: str, held_out: str = "crc32(cast(doc_id as string)) % 4 = 2") -> DataFrame:
    """Language of every document, learned from the labels of those for which `held_out` is not true."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    found = identify(docs.drop("lang"), train(docs, "not held_out"))
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")
