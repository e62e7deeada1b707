"""Counts against plain Python, and limits that follow a language and source."""

from __future__ import annotations

import random
import re
from collections import Counter

from tessera.llm import adaptive_rules as rules


def plain(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(again))


def test_counts_equal_plain_python():
    rng = random.Random(4)
    texts = [None, "", " \n\t", "#", "one", "a b c a b c", "a a a a", "é x y |", "漢字 <b>\r\n漢字 <b>\r\n", "x " * 40_000, "y" * 90_000, "#\n#\n \n \n#", "a\vb\fc\x1cd"]
    texts += ["".join(rng.choice("ab é\n#\t") for _ in range(rng.randrange(300))) for _ in range(200)]
    for text in texts:
        assert rules.text_counts(text) == plain(text), repr(text)[:80]


def prose(rng, length, symbols=0):
    return " ".join("".join(rng.choice("aeiounrstl") for _ in range(length + rng.randrange(3))) + "#" * (i < symbols) for i in range(80))


def test_limits_follow_language_and_source(spark):
    rng = random.Random(7)
    rows = [("long", "a", prose(rng, 9)) for _ in range(250)] + [("short", "a", prose(rng, 3)) for _ in range(250)]
    # A third of one source is junk: it must not set the limits.
    rows += [("long", "b", prose(rng, 9)) for _ in range(200)] + [("long", "b", prose(rng, 9, 60)) for _ in range(100)]
    rows += [("short", "a", prose(rng, 9)), ("long", "a", prose(rng, 3)), ("long", "few", prose(rng, 9)), ("long", "few", prose(rng, 3)),
             (None, None, prose(rng, 9)), (None, None, prose(rng, 9, 80)), ("long", "a", None), ("long", "a", "too short"), ("long", "a", "the same words " * 30)]
    df = spark.createDataFrame([(i, *r, "old") for i, r in enumerate(rows)], "doc_id long, lang string, source string, text string, kept string")
    out = {r.doc_id: r for r in rules.judge_documents(spark, df).collect()}
    kept = [out[i].kept for i in range(len(rows))]
    assert all(kept[:700]) and not any(kept[700:800])
    assert kept[800:] == [False, False, True, False, True, False, False, False, False]
    assert [out[i].base_failed for i in range(800, len(rows))] == [False] * 6 + [True] * 3


def test_merged_sketches_and_exact_quantiles(spark):
    rng = random.Random(2)
    counted = spark.createDataFrame([("l", "s", 100, 100 + rng.randrange(900), 0, 1, 0, 0) for _ in range(1001)],
                                    "lang string, source string, " + ", ".join(f"{c} long" for c in rules.COUNTS))
    parts = counted.randomSplit([0.5, 0.5], 1)
    whole = {tuple(r) for r in rules.sketches(counted).collect()}
    merged = rules.sketches(parts[0]).unionByName(rules.sketches(parts[1])).groupBy("lang", "source", "measure", "bin").sum("n")
    assert {tuple(r) for r in merged.collect()} == whole
    low, mid, high = (sorted(r.word_chars / 100 for r in counted.collect())[i] for i in (250, 500, 750))
    found = rules.limits(rules.sketches(counted)).first().limits["word_length"]
    assert abs(found.low - (mid - 7 * (high - mid))) < 0.02 * 8 * high and abs(found.high - (mid + 7 * (mid - low))) < 0.02 * 8 * mid


def test_no_rows_and_few_rows(spark, documents):
    assert rules.judge_documents(spark, documents([])).count() == 0
    text = " ".join(f"w{i}" for i in range(60))
    out = rules.judge_documents(spark, documents([(1, text), (1, text), (None, text + " ###"), (3, "")]), keep_text=True)
    assert sorted((str(r.doc_id), r.kept) for r in out.collect()) == [("1", True), ("1", True), ("3", False), ("None", True)] and "text" in out.columns
