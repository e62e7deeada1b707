"""The whole pipeline over a small table that the test writes."""

from __future__ import annotations

import random

import corpus_pipeline
from tokenizers import Tokenizer

from tessera.llm.bpe import default_tokenizer


def test_stages_decide_what_reaches_the_tokens(spark, documents, tmp_path):
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choice("aeiounrstl") for _ in range(rng.randrange(2, 9))) for _ in range(80))
    good = {i: prose() for i in range(1, 61)}
    rows = [(i, t, "ab"[i % 2]) for i, t in good.items()] + [(i + 100, t + " more", "a") for i, t in good.items() if i < 20]
    rows += [(i + 200, prose().upper().replace(" ", "!! "), "b") for i in range(40)] + [(300, "", "a"), (301, None, None), (None, prose(), "a"), (1, good[1], "b")]
    rows[5] = (6, good[6] + " mail jo.doe@mail.example.org", "a")  # made up for the test
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1) for i in range(1, 61)] + [(i + 200, 0) for i in range(40)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in out]
    assert not [i for i in ids if i and 100 < i < 300]
    assert {i for i in ids if i} <= set(range(1, 61)) and len(set(ids)) > 30 and len(ids) > 60
    library = Tokenizer.from_file(default_tokenizer())
    pieces = {library.id_to_token(int.from_bytes(r.ids[i:i + 4], "little")) for r in out if r.doc_id == 6 for i in range(0, len(r.ids), 4)}
    assert "doe</w>" not in pieces
