"""The conversation trie against a plain one, on small made-up conversations."""

import hashlib
import random

import pytest

from vitalflow.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"  # depth clashes with a result column


def plain_trie(turns, conversations):
    """Every beginning as a tuple of turns, and sums over all that start with it."""
    paths = {c: [] for c in conversations if c is not None}
    for conv, turn, role, text in sorted(((c, -1 if t is None else t, r or "", x or "") for c, t, r, x, _ in turns if c is not None)):
        paths.setdefault(conv, []).append((role, text))
    members = {}
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(conv)
    children = {n: sum(len(m) == len(n) + 1 and m[:len(n)] == n for m in members) for n in members}
    rows = set()
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        ends = sorted(c for c in convs if len(paths[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node],
                  sum(not children[m] for m in below), sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def made_up(pick, convs, turns, words):
    rows = []
    for c in range(convs):
        for t in range(pick.randrange(turns + 1)):
            rows.append((c * 3, t * 2 or None, pick.choice(["user", None]), pick.choice(words), "x"))
    return rows


def long_rows(pick):
    """One conversation with most of all turns, others that leave it on the way, and copies of it."""
    main = [pick.choice(["é", "b", "long text"]) for _ in range(150)]
    rows = [(0, t, "user", x, None) for t, x in enumerate(main)]
    for c in range(1, 12):
        rows += [(c, t, "user", x, None) for t, x in enumerate(main[:c * 13] + ["leaves"] * (c % 3))]
    return rows


@pytest.mark.parametrize("small", [1, 5, 1000])
def test_equals_a_plain_trie(spark, monkeypatch, small):
    monkeypatch.setattr(prefix_trie, "SMALL", small)  # so that few nodes also need rounds over all tasks
    monkeypatch.setattr(prefix_trie, "BLOCK_IDS", 3)
    pick = random.Random(small)
    odd = [(None, 1, "user", "nobody", None), (7, 3, "user", "same turn", None), (7, 3, "user", "same turn", None), (7, 3, "bot", None, None),
           (7, None, "user", "", None), (8, 1, "user", "x" * 100_000, None)]
    for rows in (made_up(pick, 40, 5, ["a", "b", None]) + odd, long_rows(pick)):
        ids = [(r[0],) for r in rows] + [(500,), (501,), (500,), (None,)]
        got = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame(ids, "conv_id long")).collect()
        want = plain_trie(rows, [c for c, in ids])
        assert len(got) == len(want)
        assert {tuple(r) for r in got} == want


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.conversation_trie(turns, turns).count() == 0
    only = prefix_trie.conversation_trie(turns, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(4, 0, None, 1, 0, 1, 0, hashlib.sha256(b"4").hexdigest())]
