"""Components against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tessera.llm import similar_sets


def words_of(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)})
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = {i: words_of(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((i, len(s), find(i)) for i, s in sets.items())


@pytest.mark.parametrize("leaders", [True, False])
def test_equals_brute_force(spark, documents, monkeypatch, leaders):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    passage = " ".join(word() for _ in range(60))
    rows = []
    for _ in range(25):
        base = [word() for _ in range(rng.choice([4, 5, 6, 9, 30, 120]))]
        for _ in range(rng.randrange(1, 9)):
            for _ in range(rng.randrange(0, 3)):
                base[rng.randrange(len(base))] = word()
            rows.append(" ".join(base) + (" " + passage if rng.random() < 0.3 else ""))
    rows += [None, "", " \t\n", "one", "ONE ", "one", "É a b", "é a b", "A b C d e f", "a\vb c\fd E  f", "x " * 60_000, "y" * 50_000]
    rows = list(enumerate(rows, 100))
    rng.shuffle(rows)
    monkeypatch.setattr(similar_sets, "SETS_PER_PART", 40)
    monkeypatch.setattr(similar_sets, "PAIRS_AT_ONCE", 50)
    if not leaders:  # the index alone has to find every link
        monkeypatch.setattr(similar_sets, "verified", lambda s, d, h, p, f=similar_sets.verified: f(s, d, h, p) if "pairs" in str(p.inputFiles()[:1]) else p.select("a", "b").limit(0))
    assert sorted(map(tuple, similar_sets.near_duplicates(spark, documents(rows)).collect())) == brute(rows)


def test_repeated_and_missing_ids_and_no_rows(spark, documents):
    text, other = "one two three four five six", "seven eight nine ten eleven twelve"
    out = similar_sets.near_duplicates(spark, documents([(7, text), (7, text), (3, text), (None, text), (None, None), (9, other), (7, other)]))
    assert sorted((str(r.doc_id), str(r.component_id)) for r in out.collect()) == [
        ("3", "3"), ("7", "3"), ("7", "3"), ("7", "3"), ("9", "3"), ("None", "3"), ("None", "None")]
    assert similar_sets.near_duplicates(spark, documents([])).count() == 0


def test_bits_never_show_more_differences_than_there_are():
    rng = np.random.default_rng(4)
    for n, m, shared in [(1, 1, 0), (1, 1, 1), (40, 90, 30), (400, 420, 390), (5_000, 300, 300), (900, 900, 100)]:
        common, a, b = (rng.integers(0, 1 << 63, k, np.uint64) for k in (shared, n - shared, m - shared))
        a, b = np.append(common, a), np.append(common, b)
        least = similar_sets.least_difference(similar_sets.parity_bits(a), similar_sets.parity_bits(b))
        assert least <= n + m - 2 * shared
        if 75 * max(n, m) <= 100 * min(n, m):  # other sizes never link, and are not compared
            assert (least > (n + m) / 7) == (100 * shared < 75 * (n + m - shared)), "far from the limit, the bits decide"
