"""Quality classifier over passages: attention-based multiple-instance learning.

Only whole documents carry labels. A document is a bag of passages; each is
encoded by a learned layer over its character-pair counts, a gated attention
unit weighs the passages against each other, and the weighted mean is scored.
Everything is trained together from the documents' labels.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASSAGE_BYTES = 512
#: Bounds of the sample that a classifier is fitted on.
FIT_DOCUMENTS = 4_000
FIT_BYTES = 48_000_000
#: Part of these bytes that one text may take; a larger one is no example.
LARGEST_SHARE = 1 / 8
#: Bytes of text that are counted at once.
BLOCK_BYTES = 1 << 20


def _classes() -> np.ndarray:
    """A class for each byte: 0 the text's end, then groups of like characters."""
    groups = ["aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", string.digits, " ", "\n\r", "\t", ".", ",",
              "!", "?", ";:", "'\"", "-_", "()[]{}", "<>", "|", "/\\", "@", "#$", "%&", "*+=~^`"]
    table = np.full(256, len(groups) + 1)
    for number, group in enumerate(groups, 1):
        table[list(group.encode())] = number
    table[128:192] = len(groups) + 2
    table[192:] = len(groups) + 3
    return table


CLASSES = _classes()
KINDS = int(CLASSES.max()) + 1
PAIRS = KINDS * KINDS
#: The pair counts and, last, how often the passage repeats itself.
WIDTH = PAIRS + 1
#: Buckets for runs of four bytes, and the unit in which their repeats are kept.
BUCKETS, WHOLE = 1024, 65_535


def _repeats(data: np.ndarray, passage: np.ndarray, passages: int) -> np.ndarray:
    if len(data) < 5:
        return np.zeros(passages)
    wide = data.astype(np.uint32)
    runs = (wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24) * np.uint32(2_654_435_761) >> 22
    found = np.bincount(runs + passage[:-3] * BUCKETS, minlength=passages * BUCKETS).reshape(-1, BUCKETS).astype(float)
    total = found.sum(axis=1)
    return (found * (found - 1)).sum(axis=1) / np.maximum(total * (total - 1), 1) * WHOLE


def count_passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (passages of each text, counts of each passage), over whole
    texts. The last count is the chance, in parts of ``WHOLE``, that two runs of
    four bytes in the passage are alike; null and empty texts have one passage without pairs. A text longer
    than a block stays whole."""
    data = [np.frombuffer((t.as_py() or "").encode("utf-8", "replace"), np.uint8) for t in texts]
    at = 0
    while at < len(data):
        to, size = at + 1, len(data[at])
        while to < len(data) and size + len(data[to]) <= BLOCK_BYTES:
            size += len(data[to])
            to += 1
        passages = np.array([max(1, -(-len(d) // PASSAGE_BYTES)) for d in data[at:to]])
        counts = np.zeros((passages.sum(), WIDTH), np.uint16)
        first = 0
        for d, n in zip(data[at:to], passages, strict=True):
            kinds = np.append(CLASSES[d], 0)
            for start in range(0, n, BLOCK_BYTES // PASSAGE_BYTES):
                end = min(n, start + BLOCK_BYTES // PASSAGE_BYTES)
                part = kinds[start * PASSAGE_BYTES:end * PASSAGE_BYTES + 1]
                passage = np.arange(len(part) - 1) // PASSAGE_BYTES
                rows = counts[first + start:first + end]
                rows[:, :PAIRS] = np.bincount(part[:-1] * KINDS + part[1:] + passage * PAIRS, minlength=len(rows) * PAIRS).reshape(-1, PAIRS)
                rows[:, PAIRS] = _repeats(d[start * PASSAGE_BYTES:end * PASSAGE_BYTES], passage, len(rows))
            first += n
        yield passages, counts
        at = to


def _features(counts: np.ndarray) -> np.ndarray:
    found = counts.astype(np.float32)
    pairs = found[:, :PAIRS]
    found[:, :PAIRS] = np.sqrt(pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1))
    found[:, PAIRS] = np.log1p(found[:, PAIRS] / WHOLE * BUCKETS) / 3
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


class PassageClassifier:
    """Encoder, gated attention and score; ``fit`` trains all by gradients."""

    def __init__(self, seed: int = 7, hidden: int = 24, gates: int = 12):
        rng = np.random.default_rng(seed)
        scale = lambda a, b: (rng.standard_normal((a, b)) / np.sqrt(a)).astype(np.float32)
        self.weights = {"encode": scale(WIDTH, hidden) * 4, "shift": np.zeros(hidden, np.float32),
                        "look": scale(hidden, gates), "gate": scale(hidden, gates), "attend": scale(gates, 1)[:, 0],
                        "score": np.zeros(hidden, np.float32), "prior": np.zeros(1, np.float32)}

    def _forward(self, x: np.ndarray, passages: np.ndarray) -> dict:
        w = self.weights
        starts = np.cumsum(passages) - passages
        of = np.repeat(np.arange(len(passages)), passages)
        h = np.tanh(x @ w["encode"] + w["shift"])
        look, gate = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
        s = (look * gate) @ w["attend"]
        e = np.exp(s - np.maximum.reduceat(s, starts)[of])
        a = e / np.add.reduceat(e, starts)[of]
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "look": look, "gate": gate, "a": a, "z": z, "of": of, "starts": starts, "p": _sigmoid(z @ w["score"] + w["prior"])}

    def scores(self, counts: np.ndarray, passages: np.ndarray) -> np.ndarray:
        return self._forward(_features(counts), passages)["p"].astype(float)

    def _gradients(self, x: np.ndarray, passages: np.ndarray, label: np.ndarray) -> dict:
        w, f = self.weights, self._forward(x, passages)
        h, look, gate, a, of = f["h"], f["look"], f["gate"], f["a"], f["of"]
        off = ((f["p"] - label) / len(label)).astype(np.float32)
        dz = (off[:, None] * w["score"])[of]
        da = (h * dz).sum(axis=1)
        ds = a * (da - np.add.reduceat(a * da, f["starts"])[of])
        both = ds[:, None] * w["attend"]
        dlook, dgate = both * gate * (1 - look**2), both * look * gate * (1 - gate)
        dh = (a[:, None] * dz + dlook @ w["look"].T + dgate @ w["gate"].T) * (1 - h**2)
        return {"encode": x.T @ dh, "shift": dh.sum(axis=0), "look": h.T @ dlook, "gate": h.T @ dgate,
                "attend": (look * gate).T @ ds, "score": f["z"].T @ off, "prior": off.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 750, batch: int = 64, rate: float = 0.01,
            seed: int = 7) -> PassageClassifier:
        """Adam over at least ``steps`` shuffled batches of documents, in whole
        passes over them. Without labels of both kinds
        the score is the share of label 1 (a half without any)."""
        share = float(np.clip(np.mean(labels), 1e-3, 1 - 1e-3)) if len(labels) else 0.5
        self.weights["prior"][:] = np.log(share / (1 - share))
        if len(set(labels.tolist())) < 2:
            return self
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        done = 0
        while done < steps:
            order = rng.permutation(len(bags))
            for at in range(0, len(order), batch):
                chosen, done = order[at:at + batch], done + 1
                x = _features(np.concatenate([bags[i] for i in chosen]))
                found = self._gradients(x, np.array([len(bags[i]) for i in chosen]), labels[chosen])
                for k, g in found.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.weights[k] -= (rate * (mean[k] / (1 - 0.9**done)) / (np.sqrt(square[k] / (1 - 0.99**done)) + 1e-7)).astype(np.float32)
        return self


def fit_quality(documents: DataFrame, labels: DataFrame, most_documents: int = FIT_DOCUMENTS, most_bytes: int = FIT_BYTES,
                seed: int = 7) -> PassageClassifier:
    """Fits on at most ``most_documents`` labelled documents and ``most_bytes``
    bytes of their whole texts, taken in the order of a hash of their ids. A text
    of more than ``LARGEST_SHARE`` of these bytes is left out, so none ends the sample.
    ``documents`` has doc_id and text, ``labels`` doc_id and quality; rows with
    a null in any of these are no examples."""
    order = F.xxhash64("doc_id", F.lit(seed))
    chosen = (labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
              .orderBy(order, "quality").limit(most_documents))
    fits = F.octet_length("text") <= most_bytes * LARGEST_SHARE  # false for null texts too
    examples = documents.select("doc_id", "text").filter(fits).join(F.broadcast(chosen), "doc_id")
    so_far = Window.orderBy(order, "quality", F.xxhash64("text"))  # over the bounded sample
    bounded = examples.withColumn("_bytes", F.sum(F.octet_length("text")).over(so_far)).filter(F.col("_bytes") <= most_bytes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, at = batch["quality"].to_pylist(), 0
            for passages, counts in count_passages(batch["text"]):
                ends = np.cumsum(passages)
                bags = [counts[e - n:e].tobytes() for e, n in zip(ends, passages, strict=True)]
                yield pa.RecordBatch.from_pydict({"bag": pa.array(bags, pa.binary()), "label": pa.array(labels[at:at + len(bags)], pa.int32())})
                at += len(bags)

    rows = bounded.select("text", F.col("quality").cast("int").alias("quality")).mapInArrow(count, "bag binary, label int").collect()
    bags = [np.frombuffer(r.bag, np.uint16).reshape(-1, WIDTH) for r in rows]
    return PassageClassifier(seed).fit(bags, np.array([r.label for r in rows], np.float32), seed=seed)


def score_quality(documents: DataFrame, model: PassageClassifier, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Adds the score (0 to 1, higher: better) of every whole text; null and
    empty texts are scored as a passage without content. Every row and other
    column is kept; a column named like the score is replaced."""
    kept = documents.drop(score_col)
    schema = T.StructType([*kept.schema.fields, T.StructField(score_col, T.DoubleType())])
    at = kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(counts, passages) for passages, counts in count_passages(batch.column(at))]
            scores = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_col])

    return kept.mapInArrow(run, schema)
