"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

The tokenizer file (the JSON format of word-level BPE vocabularies with an
end-of-word suffix) fixes normalisation, the word pattern, the vocabulary and
the merges. A word is encoded over two contiguous arrays: the parts that are
left and, beside each part, the rank of merging it with its right neighbour.
The smallest rank is found by a scan, its right boundary is deleted and the two
neighbouring ranks are looked up again, until no pair has a rank. Words longer
than ``SCAN_LIMIT`` symbols take a heap instead of the scan; both give the same
parts.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Symbols up to which scanning for the smallest rank beats a heap.
SCAN_LIMIT = 256
#: Runs of non-space characters remembered per task, in each of two generations.
CACHE_RUNS = 200_000
#: Bits of a token id.
ID_BITS = 20
NO_RANK = 1 << 60
SEPARATORS = frozenset("\x1c\x1d\x1e\x1f")


def read_tokenizer(path: str) -> dict:
    """The parts of a tokenizer file that encoding and decoding need (about 2 MB)."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    return {
        "vocab": spec["model"]["vocab"],
        "merges": [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]],
        "suffix": spec["model"]["end_of_word_suffix"] or "",
        "pattern": split["pattern"]["Regex"],
        "special": {t["content"]: t["id"] for t in spec["added_tokens"]},
    }


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: visible Latin-1
    characters for themselves, the others from code point 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes texts to token ids; one per task."""

    def __init__(self, tokenizer: dict):
        vocab = tokenizer["vocab"]
        symbols = byte_symbols()
        self.first = [vocab[s] for s in symbols]
        self.last = [vocab[s + tokenizer["suffix"]] for s in symbols]
        # A pair of ids gives its rank and, in the low bits, the id it merges to.
        self.ranks = {vocab[a] << ID_BITS | vocab[b]: rank << ID_BITS | vocab[a + b]
                      for rank, (a, b) in enumerate(tokenizer["merges"])}
        self.words = regex.compile(tokenizer["pattern"])
        self.special = tokenizer["special"]
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if self.cut is None or not any(s in text for s in self.special):
            return self._plain(text)
        return b"".join(np.array([self.special[piece]], "<u4").tobytes() if piece in self.special else self._plain(piece)
                        for piece in self.cut.split(text))

    def _plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text)
        # Characters are lowered one by one, so a capital sigma never becomes a final sigma.
        text = "".join(c.lower() for c in text) if "Σ" in text else text.lower()
        recent, out = self.recent, []
        # No word of the pattern spans white space; str.split also cuts at four control characters that are none.
        for run in text.split() if SEPARATORS.isdisjoint(text) else regex.split(r"\s+", text):
            ids = recent.get(run)
            if ids is None:
                ids = recent[run] = self.older.get(run) or self._run(run)
                if len(recent) >= CACHE_RUNS or len(run) > SCAN_LIMIT:
                    self.older, self.recent = (recent, {}) if len(recent) >= CACHE_RUNS else (self.older, recent)
                    self.recent.pop(run, None)
                    recent = self.recent
            out.append(ids)
        return b"".join(out)

    def _run(self, run: str) -> bytes:
        return np.array([i for word in self.words.findall(run) for i in self.merge(word.encode())], "<u4").tobytes()

    def merge(self, word: bytes) -> list[int]:
        parts = [self.first[b] for b in word[:-1]] + [self.last[word[-1]]]
        return self._scan(parts) if len(parts) <= SCAN_LIMIT else self._heap(parts)

    def _scan(self, parts: list[int]) -> list[int]:
        known = self.ranks.get
        ranks = [known(a << ID_BITS | b, NO_RANK) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (best := min(ranks)) < NO_RANK:
            i = ranks.index(best)
            parts[i] = best & (1 << ID_BITS) - 1
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = known(parts[i] << ID_BITS | parts[i + 1], NO_RANK)
            if i:
                ranks[i - 1] = known(parts[i - 1] << ID_BITS | parts[i], NO_RANK)
        return parts

    def _heap(self, parts: list[int]) -> list[int]:
        n = len(parts)
        right, left = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and right[i] < n and (best := self.ranks.get(pair := parts[i] << ID_BITS | parts[right[i]])):
                heapq.heappush(heap, (best, i, pair))

        for i in range(n):
            offer(i)
        while heap:
            best, i, pair = heapq.heappop(heap)
            j = right[i]
            if parts[i] < 0 or j >= n or parts[i] << ID_BITS | parts[j] != pair:
                continue  # one side was merged since
            parts[i], parts[j] = best & (1 << ID_BITS) - 1, -1
            right[i] = right[j]
            if right[i] < n:
                left[right[i]] = i
            offer(left[i])
            offer(i)
        return [p for p in parts if p >= 0]


def _with_column(df: DataFrame, name: str, kind: T.DataType) -> tuple[DataFrame, T.StructType]:
    kept = df.drop(name)
    return kept, T.StructType([*kept.schema.fields, T.StructField(name, kind)])


def encode(df: DataFrame, tokenizer: dict, text_col: str = "text", ids_col: str = "ids",
           keep_text: bool = True) -> DataFrame:
    """Adds the token ids of every whole text as ``ids_col``: binary, four
    little-endian bytes a token. Null and empty texts get no tokens. A column
    that has the name already is replaced; every other column is kept
    (the text itself unless ``keep_text`` is false), as are repeated rows."""
    source = df.withColumn(ids_col, F.col(text_col)) if ids_col != text_col else df
    source = source if keep_text or ids_col == text_col else source.drop(text_col)
    schema = T.StructType([T.StructField(f.name, T.BinaryType()) if f.name == ids_col else f for f in source.schema])
    at = source.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for batch in batches:
            ids = pa.array((encoder.encode(t.as_py()) for t in batch.column(at)), pa.binary(), size=batch.num_rows)
            yield pa.RecordBatch.from_arrays([ids if i == at else c for i, c in enumerate(batch.columns)], batch.schema.names)

    return source.mapInArrow(run, schema)


def decode(df: DataFrame, tokenizer: dict, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Adds the text of the token ids in ``ids_col`` as ``text_col``: the
    tokens in their written form, parted by single spaces, since these
    vocabularies name no decoder of their own. No ids give an empty text."""
    kept, schema = _with_column(df, text_col, T.StringType())
    at = kept.columns.index(ids_col)
    tokens = {i: t for t, i in (tokenizer["vocab"] | tokenizer["special"]).items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((" ".join(map(tokens.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4").tolist()))
                              for ids in batch.column(at)), pa.string(), size=batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, text_col])

    return kept.mapInArrow(run, schema)
