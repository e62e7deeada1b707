"""What is removed, against a count of every 400-byte string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tessera.llm import repeated_passages


def brute(rows, keep_first):
    data = [(i, (t or "").encode()) for i, t in rows]
    count, seen = Counter(d[s:s + 400] for _, d in data for s in range(len(d) - 399)), set()
    for i, d in data:
        gone = set()
        for s in range(len(d) - 399):
            if d[s:s + 400] in seen or not keep_first and count[d[s:s + 400]] > 1:
                gone.update(range(s, s + 400))
            seen.add(d[s:s + 400])
        yield i, len(d), len(gone), sum(g - 1 not in gone for g in gone), bytes(b for n, b in enumerate(d) if n not in gone)


@pytest.mark.parametrize("keep_first", [True, False])
def test_equals_brute_force(spark, documents, monkeypatch, keep_first):
    monkeypatch.setattr(repeated_passages, "PLACES_PER_PART", 7)
    rng = random.Random(11)
    prose = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [prose(n) for n in (330, 380, 399, 450, 900)]
    texts = [prose(rng.randrange(0, 500)) + "".join(rng.choice(passages)[rng.randrange(30):] + prose(rng.randrange(0, 60)) for _ in range(rng.randrange(4)))
             for _ in range(50)]
    texts += [texts[3], texts[4], None, "", "x" * 399, "x" * 400, "y" * 401, "ab" * 700, prose(3000) * 2]
    rows = [(None, texts[5]), *enumerate(texts)]
    if not keep_first:
        rows.append((7, texts[7]))
    out = repeated_passages.without_repeated(spark, documents(rows[::-1]), keep_first).collect()
    key = lambda r: tuple(map(repr, r))
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out), key=key) == sorted(brute(rows, keep_first), key=key)
    assert repeated_passages.without_repeated(spark, documents([])).count() == 0


@pytest.mark.parametrize("keep_first", [True, False])
def test_no_task_sorts_all_surroundings_of_a_common_passage(spark, documents, monkeypatch, keep_first):
    sort = repeated_passages.previous_factors

    def few_only(surroundings):
        assert len(surroundings) < 40
        return sort(surroundings)

    monkeypatch.setattr(repeated_passages, "PLACES_PER_PART", 10)
    monkeypatch.setattr(repeated_passages, "previous_factors", few_only)
    rng = random.Random(5)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage, longer = prose(300), prose(130)
    rows = [(i, prose(450) + passage + (longer[:95 + i] if i % 4 == 0 else "") + prose(450)) for i in range(60)]
    out = repeated_passages.without_repeated(spark, documents(rows), keep_first).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out) == sorted(brute(rows, keep_first))
    assert sum(r.n_removed > 0 for r in out) > 5
