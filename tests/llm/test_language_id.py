"""Language identification: against a plain scorer, and on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitalflow.llm import language_id

# Syllables of two invented languages.
SYLLABLES = {"aa": ["ka", "mu", "to", "ré", "sil"], "bb": ["ost", "ñe", "wik", "gru", "to"]}


def made_up(lang, words, pick):
    return " ".join("".join(pick.choice(SYLLABLES[lang]) for _ in range(3)) for _ in range(words)).capitalize() + "."


def ngrams(text):
    plain = "".join(c if not c.isascii() else c.lower() if c.isalpha() else " " for c in text)
    return [plain[i:i + n] for n in language_id.ORDERS for i in range(len(plain) - n + 1)]


@pytest.mark.parametrize("block", [1 << 20, 7])
def test_every_ngram_of_every_row_counts_once(monkeypatch, block):
    monkeypatch.setattr(language_id, "BLOCK", block)
    texts = ["Añb b", "", "x", None, "𝄞", "hello wörld, again" * 3, "aaa"]
    got, names = {}, set()
    for rows, starts, found in language_id.character_ngrams(pa.array(texts), 1 << 30):
        for row, part in zip(rows.tolist(), np.split(found, starts[1:])):
            got.setdefault(row, []).extend(part.tolist())
    for i, text in enumerate(texts):
        want = Counter(ngrams(text or ""))
        assert sorted(Counter(got.get(i, [])).values()) == sorted(want.values())
        names.update(want)
    assert len({b for row in got.values() for b in row}) == len(names)  # enough buckets for one each


def test_held_out_texts_are_told_apart(spark):
    pick = random.Random(2)
    known = [(i, made_up(lang, 20, pick), lang, "clash") for i, lang in enumerate(["aa", "bb"] * 40)]
    odd = [(100, None, "aa", None), (101, "", "bb", None), (102, "12 34 !?", "aa", None), (None, made_up("bb", 5, pick), None, None),
           (103, made_up("aa", 20_000, pick), None, None), (103, made_up("aa", 3, pick), None, None)]
    schema = "doc_id long, text string, lang string, score string"
    docs = spark.createDataFrame(known + odd, schema).repartition(3)
    model = language_id.train(docs, "doc_id < 60")
    assert model.languages == ["aa", "bb"]
    got = language_id.identify(docs, model).select("row.doc_id", "row.lang", "row.score", "lang_pred", F.col("score").alias("sure")).collect()
    assert len(got) == len(known) + len(odd)
    assert all(r.lang_pred == r.lang for r in got if r.doc_id is not None and r.doc_id < 100)
    assert {r.doc_id: (r.lang_pred, r.sure) for r in got if r.doc_id in (100, 101, 102)} == dict.fromkeys((100, 101, 102), ("und", 0.0))
    assert [r.lang_pred for r in got if r.doc_id is None] == ["bb"]
    assert [r.lang_pred for r in got if r.doc_id == 103] == ["aa", "aa"]
    assert all(0 <= r.sure <= 1 for r in got)


def test_scores_equal_a_plain_naive_bayes(spark):
    pick = random.Random(3)
    rows = [(i, made_up(lang, 4, pick), lang) for i, lang in enumerate(["aa", "bb", "aa"] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs)
    counts = {lang: Counter(g for _, t, x in rows if x == lang for g in ngrams(t)) for lang in model.languages}

    def chance(text, lang):
        total = sum(counts[lang].values()) + language_id.SMOOTHING * language_id.BUCKETS
        return math.log(sum(x == lang for *_, x in rows) / len(rows)) + sum(
            math.log((counts[lang][g] + language_id.SMOOTHING) / total) for g in ngrams(text)) / len(language_id.ORDERS)

    short = spark.createDataFrame([(i, w) for i, w in enumerate(["kato", "to", "ost", "muwik"])], "doc_id long, text string")
    for r in language_id.identify(short, model).select("row.text", "lang_pred", "score").collect():
        both = {lang: chance(r.text, lang) for lang in model.languages}
        best = max(both, key=both.get)
        # Few of these n-grams share a bucket, which moves scores slightly.
        assert r.lang_pred == best and r.score == pytest.approx(1 / sum(math.exp(v - both[best]) for v in both.values()), abs=0.02)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.train(empty)
    assert language_id.identify(empty, model).count() == 0
    one = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language_id.identify(one, language_id.train(one)).select("lang_pred", "score").collect() == [("und", 0.0)]
