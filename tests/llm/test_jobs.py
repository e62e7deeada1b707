"""The jobs over a data folder, against plain Python on small tables."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

from tessera.llm import jobs

RNG = random.Random(8)
WORDS = "the market opened higher today while traders waited for new figures and café prices rose again".split()
PROSE = [" ".join(RNG.choice(WORDS) for _ in range(n)) for n in (0, 3, 5, 40, 90, 200, 200, 400)]
TEXTS = [*PROSE, None, PROSE[5], PROSE[6] + " one more", "é" * 9, PROSE[7][:900] + "!", "short"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    root = tmp_path_factory.mktemp("texts")
    rows = [(3 * i + 1, text, "web" if i % 3 else "books") for i, text in enumerate(TEXTS)]
    documents(rows[::-1]).write.parquet(f"{root}/documents.parquet")
    labels = [(i, i % 2, 0) for i, _, _ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    pages = [(i, f"https://example.com/{i}", text) for i, text, _ in rows]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return str(root), {i: text or "" for i, text, _ in rows}


def test_fingerprints_of_edited_texts(spark, folder):
    root, texts = folder
    found = {r.doc_id: r for r in jobs.fingerprinted_documents(spark, root).collect()}
    ids = sorted(texts)
    assert sorted(found) == ids
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, cut = texts[i], len(texts[i]) // 4
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == sha(text[:len(text) - cut] + texts[after][:cut])
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1
        assert all(found[i].fingerprint == found[j].fingerprint for j in ids if texts[j] == text)


def test_archived_pages(spark, folder):
    root, texts = folder
    expected = []
    for i, text in texts.items():
        first = min(j for j in texts if texts[j] == text)
        again = len(text.encode()) >= 100 and i != first
        expected.append((i, len(text.encode()), sha(text), "revisit" if again else "response", first if again else None))
    assert sorted(map(tuple, jobs.archived_pages(spark, root).collect())) == sorted(expected)


def test_near_duplicates(spark, folder):
    root, texts = folder

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    group[i] = min(group[i], group[j])
    found = jobs.near_duplicate_documents(spark, root).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == sorted((i, len(sets[i]), group[i]) for i in texts)


def test_documents_without_repeats(spark, folder):
    root, texts = folder
    data = {i: t.encode() for i, t in texts.items()}
    strings = [d[s:s + 400] for d in data.values() for s in range(len(d) - 399)]
    repeated, expected = {s for s in set(strings) if strings.count(s) > 1}, []
    for i, d in data.items():
        gone = {b for s in range(len(d) - 399) if d[s:s + 400] in repeated for b in range(s, s + 400)}
        kept = bytes(b for n, b in enumerate(d) if n not in gone)
        expected.append((i, len(d), len(gone), sum(g - 1 not in gone for g in gone), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, jobs.documents_without_repeats(spark, root).collect())) == sorted(expected)
    assert any(r[2] for r in expected)


def test_scores_hold_out_a_fifth(spark, folder):
    root, texts = folder
    found = {r.doc_id: r for r in jobs.scored_documents(spark, root).collect()}
    assert sorted(found) == sorted(texts)
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
