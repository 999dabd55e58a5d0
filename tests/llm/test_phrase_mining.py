"""Phrase mining against a plain version, and the automaton on its own."""

import random
import re
from collections import Counter

import pytest

from vitalflow.llm import phrase_mining


def plain(rows, least, top):
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if (i, j) != (0, len(p)) and a >= own[p[i:j]]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return out


def made_up_texts():
    pick = random.Random(4)
    words = ["a", "A", "b", "ñu", "c\x01", "\x01", "new york", "d"]
    fixed = ["new york city", "of the\tthe the", "a  b a b", "c\x01 d ñu b a"]
    rows = []
    for i in range(300):
        text = "".join(pick.choice(fixed + words) + pick.choice([" ", " ", "\t ", ". ", ",", "\n", "\x0b"]) for _ in range(pick.randrange(30)))
        rows.append((i, text, pick.choice(["en", "de", "de", None]), "x"))
    return rows + [(1, None, "en", None), (None, "", None, None), (2, "a b " * 30_000, "en", None), (2, "...", "fr", None)] + rows[:3]


@pytest.mark.parametrize("group", [7, 100_000])
def test_equals_a_plain_version(spark, monkeypatch, group):
    monkeypatch.setattr(phrase_mining, "RANGE_PHRASES", group)
    monkeypatch.setattr(phrase_mining, "GROUP_LOOKUPS", group)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string").repartition(5)
    for least, top in ((20, 2000), (3, 10)):
        got = [tuple(r) for r in phrase_mining.phrases(docs, least, top).collect()]
        assert sorted(got) == sorted(plain(rows, least, top))
        assert len(got) > 10


def test_no_phrases(spark):
    schema = "doc_id long, text string, lang string"
    assert phrase_mining.phrases(spark.createDataFrame([], schema)).count() == 0
    assert phrase_mining.phrases(spark.createDataFrame([(1, None, None), (2, "too rare", "en")], schema)).count() == 0


def test_automaton_keeps_counts_and_shares_endings():
    pick = random.Random(6)
    held = sorted({tuple(pick.choice("abcdef") for _ in range(pick.randrange(1, 6))) for _ in range(800)})
    automaton = phrase_mining.CountAutomaton((" ".join(p), i * 7) for i, p in enumerate(held))
    assert [automaton.count(" ".join(p)) for p in held] == [i * 7 for i in range(len(held))]
    assert automaton.count("a zz") == 0 and automaton.count("zz") == 0
    assert len(automaton.states) < len({p[:k] for p in held for k in range(len(p) + 1)}) / 2
