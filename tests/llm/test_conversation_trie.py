"""The trie against plain Python, and list ranking in its distributed steps."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tessera.llm import conversation_trie as trie

TURNS = "conv_id long, turn int, role string, text string, node string"


def plain(turns, ids):
    talks = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text, _ in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        talks[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
    out = set()
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        leaf = lambda m: not any(len(x) == len(m) + 1 and x[:-1] == m for x in members)
        saved = sum((len(members[m]) - 1) * len(re.findall(trie.WORD, m[-1][1])) for m in below if m)
        ends = ",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(node))))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                 sum(len(m) == len(node) + 1 for m in below), sum(map(leaf, below)), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def talks(rng, n):
    """Made-up turns of few words, so that many conversations open alike."""
    return [(c, t if t else None, rng.choice(["user", None]), rng.choice(["a b", "a b", "a b c", "", None, "é x"]), "x")
            for c in range(n) for t in range(rng.choice([0, 1, 2, 3, 6]))]


@pytest.mark.parametrize("chunk, last", [(trie.CHUNK, trie.LAST), (20, 5)])
def test_trie_equals_plain_python(spark, chunk, last):
    turns = [*talks(random.Random(5), 60), (None, 1, "user", "no id", "x"), *[(c, t, "user", "long copy", "x") for c in (90, 91) for t in range(30)]]
    extra = [(i,) for i in range(70)]
    out = trie.prefix_trie(spark, spark.createDataFrame(turns, TURNS), spark.createDataFrame(extra, "conv_id long"), chunk, last).collect()
    assert len(out) == len(set(out)) and {tuple(r) for r in out} == plain(turns, range(70))


def test_blocks_do_not_change_running_sums(spark, monkeypatch):
    monkeypatch.setattr(trie, "TURN_BLOCK", 2)
    monkeypatch.setattr(trie, "TOUR_BLOCK", 3)
    monkeypatch.setattr(trie, "PARTS", 2)
    turns = talks(random.Random(8), 30)
    ids = {t[0] for t in turns}
    assert {tuple(r) for r in trie.prefix_trie(spark, spark.createDataFrame(turns, TURNS)).collect()} == plain(turns, ids)


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert trie.prefix_trie(spark, none).count() == 0
    only = trie.prefix_trie(spark, none, spark.createDataFrame([(7,), (7,), (9,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(7, 0, None, 2, 0, 1, 0, hashlib.sha256(b"7,9").hexdigest())]
