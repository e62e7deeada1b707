"""Token ids against the public library, and the written tokens against its decoder."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def spec():
    return bpe.read_tokenizer(PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def odd_texts():
    rng = random.Random(4)
    letters = "abcdefgh éßñçİΣς漢字かな\U0001f600'!?.,019 \t\n \x1c"
    return (["", " ", "a", "ΑΣ ΟΔΟΣ", "it's we'll they'd", "x" * 3000, "abc" * 900 + "!" * 400,
             "start<|endoftext|>MID  dle<|startoftext|>", "é é", "many words " * 2000]
            + ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(500)])


def test_ids_and_decoded_text_equal_the_librarys(spark, spec, library):
    texts = odd_texts()
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "n int, text string, ids string").drop("ids")
    for r in bpe.decode(bpe.encode(df, spec), spec).collect():
        expected = library.encode(texts[r.n], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == expected, texts[r.n][:50]
        assert r.decoded == library.decode(expected, skip_special_tokens=False)


def test_heap_and_scan_agree(spec):
    encoder = bpe.WordEncoder(spec)
    rng = random.Random(5)
    for _ in range(300):
        word = "".join(rng.choice("theandion") for _ in range(rng.randrange(1, 60))).encode()
        parts = [encoder.first[b] for b in word[:-1]] + [encoder.last[word[-1]]]
        assert encoder._scan(list(parts)) == encoder._heap(list(parts))


def test_null_texts_repeated_rows_clashing_names_and_no_rows(spark, spec):
    df = spark.createDataFrame([(1, None, "x"), (2, "two two", "y"), (2, "two two", "y")], "doc_id long, text string, ids string")
    rows = bpe.decode(bpe.encode(df, spec), spec, text_col="text").orderBy("doc_id").collect()
    assert [len(r.ids) for r in rows] == [0, 8, 8]
    assert [r.text for r in rows] == ["", "two</w> two</w>", "two</w> two</w>"]
    assert bpe.encode(df.limit(0), spec).count() == 0
