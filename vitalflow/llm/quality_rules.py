"""Quality filter whose cut-offs come with a guarantee on false rejections.

Base rules reject texts of fewer than ten words and texts that mostly repeat
themselves.  Further rules each compare one share of a text with a cut-off.
Cut-offs are fitted per stratum (by default the language) on labelled documents:
a cut-off is certified when the exact binomial upper bound on the share of good
documents it rejects stays below the allowed risk.  Cut-offs are tested from the
most lenient to the strictest and testing stops at the first failure, so trying
many of them needs no correction; strata and rules are corrected by Bonferroni.
Among the certified cut-offs the one that best separates the labels is taken; a
stratum without enough labels gets none and keeps its documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.staging import Staging, read_table
from vitalflow.llm.textarrays import BYTE_CODES, IS_SPACE, mix, rows_of, slices, span_hashes, spans, word_windows, words

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
PUNCTUATION = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
CAPITALS = np.isin(np.arange(256), np.arange(65, 91))

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
RULES = ("punctuation", "capitals", "repeated", "duplicate_lines")
STEPS = 200  # shares are compared in steps of half a percent

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURE_FIELDS = [(n, pa.int64()) for n in COUNTS] + [(r, pa.int32()) for r in RULES]
MEASURE_TYPE = "struct<" + ",".join([f"{n}:bigint" for n in COUNTS] + [f"{r}:int" for r in RULES]) + ">"


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once, and is it not the first of its kind?"""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def _measure_slice(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    n = len(offsets) - 1

    def per_row(rows, weights=None):
        return np.bincount(rows, weights, n).astype(np.int64)

    def bytes_per_row(mask):
        return np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets])

    in_word = ~IS_SPACE[data]
    _, _, rows, hashes = words(data, offsets, lower=False)
    n_words = per_row(rows)
    out = {"n_words": n_words, "n_symbols": bytes_per_row(SYMBOLS[data]),
           "word_chars": bytes_per_row(in_word & ((data & 0xC0) != 0x80))}

    windows, first = word_windows(hashes, rows, REPEAT_WINDOW)
    twice, _ = _repeated(mix(windows ^ mix(rows[first].astype(np.uint64) + np.uint64(1))))
    cover = np.zeros(len(rows) + 1, np.int64)
    np.add.at(cover, first[twice], 1)
    np.add.at(cover, first[twice] + REPEAT_WINDOW, -1)
    out["n_repeat_words"] = per_row(rows[np.cumsum(cover)[:-1] > 0])

    starts, ends = spans(data != 10, offsets)
    word_bytes = np.concatenate(([0], np.cumsum(in_word)))
    full = word_bytes[ends] > word_bytes[starts]
    starts, ends = starts[full], ends[full]
    line_rows = rows_of(starts, offsets)
    lines = span_hashes(BYTE_CODES[data], starts, ends)
    _, later = _repeated(mix(lines ^ mix(line_rows.astype(np.uint64) + np.uint64(1))))
    out["n_dup_lines"] = per_row(line_rows[later])

    def share(part, whole):
        return (part * STEPS // np.maximum(whole, 1)).astype(np.int32)

    out["punctuation"] = share(bytes_per_row(PUNCTUATION[data]), out["word_chars"])
    out["capitals"] = share(bytes_per_row(CAPITALS[data]), out["word_chars"])
    out["repeated"] = share(out["n_repeat_words"], n_words)
    out["duplicate_lines"] = share(out["n_dup_lines"], per_row(line_rows))
    return out


def _measure(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = batch.column(0)
        text = row.field(column)
        parts = [_measure_slice(data, offsets) for _, _, data, offsets in slices(text)]
        if parts:
            fields = [pa.array(np.concatenate([p[n] for p in parts]), t) for n, t in MEASURE_FIELDS]
            yield pa.RecordBatch.from_arrays(
                [row, pa.StructArray.from_arrays(fields, [n for n, _ in MEASURE_FIELDS])], ["row", "measures"])


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """(row, measures): each input row whole, and the counts and shares of its text.

    A null text counts as empty: no words, all measures 0.  Input columns stay
    inside `row`, so none can clash with a measure.
    """
    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(lambda batches: _measure(batches, text),
                           f"row {rows.schema['row'].dataType.simpleString()}, measures {MEASURE_TYPE}")


def binomial_tail(rejected: int, good: int, risk: float) -> float:
    """P(at most `rejected` of `good`) if each were rejected with probability `risk`."""
    if rejected >= good * risk:
        return 1.0
    term = math.exp(math.lgamma(good + 1) - math.lgamma(rejected + 1) - math.lgamma(good - rejected + 1)
                    + rejected * math.log(risk) + (good - rejected) * math.log1p(-risk))
    total, k = term, rejected
    while k > 0 and term > total * 1e-17:
        term *= k / (good - k + 1) * (1 - risk) / risk
        total += term
        k -= 1
    return total


def choose_cut(steps: np.ndarray, good: np.ndarray, bad: np.ndarray, risk: float, level: float) -> int:
    """Smallest share (in steps) to reject, or STEPS * 100 when no cut-off is certified to help.

    `good` and `bad` count labelled documents at each step.
    """
    none = STEPS * 100
    order = np.argsort(steps)[::-1]
    n_good, n_bad = int(good.sum()), int(bad.sum())
    best, gain, rejected, caught = none, 0.0, 0, 0
    for i in order:
        rejected, caught = rejected + int(good[i]), caught + int(bad[i])
        if steps[i] <= 0 or binomial_tail(rejected, n_good, risk) > level:
            break
        value = caught / max(n_bad, 1) - 10 * rejected / max(n_good, 1)
        if value > gain:
            best, gain = int(steps[i]), value
    return best


def fit_cuts(measured: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05,
             error: float = 0.05) -> DataFrame:
    """(stratum, one column per rule): certified cut-offs.

    measured: columns doc_id, stratum, measures.  labels: doc_id, quality (1 good, 0 bad;
    null labels are left out).  risk: share of a stratum's good documents that all rules
    together may reject; error: probability that any such bound is broken.
    """
    labelled = measured.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"measures.{r}").alias("step"))
                                for r in RULES])).alias("r")
    counts = (labelled.select(F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), "quality", rules)
              .groupBy("stratum", "r.rule", "r.step")
              .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")))
    strata = labelled.select(F.coalesce(F.col(stratum), F.lit("")).alias("s")).distinct().count()
    share, level = risk / len(RULES), error / (len(RULES) * max(strata, 1))

    def choose(g: pd.DataFrame) -> pd.DataFrame:
        cut = choose_cut(g["step"].to_numpy(), g["good"].to_numpy(), g["bad"].to_numpy(), share, level)
        return pd.DataFrame({"stratum": [g["stratum"].iloc[0]], "rule": [g["rule"].iloc[0]], "cut": [cut]})

    cuts = counts.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cut int")
    return cuts.groupBy("stratum").agg(*[F.max(F.when(F.col("rule") == r, F.col("cut"))).alias(r) for r in RULES])


def judge(measured: DataFrame, cuts: DataFrame, stratum: str = "lang") -> DataFrame:
    """Adds base_failed and kept to rows with `measures`; a stratum without cut-offs keeps all that pass the base."""
    m = F.col("measures")
    base_failed = ((m["n_words"] < MIN_WORDS)
                   | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"]))
    rejected = F.lit(False)
    for r in RULES:
        rejected = rejected | F.coalesce(m[r] >= F.col(f"cuts.{r}"), F.lit(False))
    by_stratum = cuts.select(F.col("stratum").alias("cut_stratum"), F.struct(*RULES).alias("cuts"))
    return (measured.join(by_stratum, F.coalesce(F.col(stratum), F.lit("")) == F.col("cut_stratum"), "left")
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & ~rejected).drop("cut_stratum", "cuts"))


def score_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """One row per document: its counts, base_failed and kept."""
    spark = docs.sparkSession
    measured = measure(docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), "text"))
    measured = Staging(spark, "quality").write(
        measured.select("row.doc_id", "row.stratum", "measures"))
    judged = judge(measured, fit_cuts(measured, labels, "stratum"), "stratum")
    return judged.select("doc_id", *[f"measures.{c}" for c in COUNTS], "base_failed", "kept")


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The documents that pass, with all their columns.

    The texts are measured twice, once to fit and once to filter, so they are never shuffled.
    """
    measured = measure(docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), "text"))
    small = Staging(docs.sparkSession, "quality").write(measured.select("row.doc_id", "row.stratum", "measures"))
    cuts = fit_cuts(small, labels, "stratum")
    return judge(measure(docs), cuts, f"row.{stratum}").where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document of the corpus."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
