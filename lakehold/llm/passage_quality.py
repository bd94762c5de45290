"""Document quality by attention-based multiple-instance learning.

Quality labels hold for documents, but what makes a document poor may fill one passage of it.  Every passage
is encoded by what its characters and words look like.  A small network turns each into a
representation and a gated attention weight, and the weighted sum of a document's passages
gives its score; the weights are learned from document labels alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehold.llm.common import keyed_texts
from lakehold.runtime import ship_package

PASSAGE = 128  # words
WIDTH = 256 + 5


def passages(text: bytes | None) -> np.ndarray:
    """One row of features per passage: the square roots of the byte frequencies and five word statistics."""
    found = (text or b"").split()
    rows = np.zeros((max(1, -(-len(found) // PASSAGE)), WIDTH), dtype=np.float32)
    for k, row in enumerate(rows):
        part = found[k * PASSAGE: (k + 1) * PASSAGE]
        if part:
            raw = np.frombuffer(b"".join(part), dtype=np.uint8)
            row[:256] = np.sqrt(np.bincount(raw, minlength=256) / len(raw))
            row[256:] = (min(4.0, len(raw) / len(part) / 8), len(set(part)) / len(part), len(part) / PASSAGE,
                         sum(a == b for a, b in zip(part, part[1:])) / len(part), 1.0)
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """h = tanh(x H); weight = softmax over a document of (tanh(h V) * sigmoid(h U)) w; score = sigmoid(sum(weight h) c + b)."""

    def __init__(self, hidden: int = 24, gate: int = 12, seed: int = 7):
        rng = np.random.default_rng(seed)
        init = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.parts = {"H": init(WIDTH, hidden), "V": init(hidden, gate), "U": init(hidden, gate), "w": init(gate),
                      "c": init(hidden), "b": np.zeros(1, np.float32)}

    def _forward(self, x: np.ndarray, starts: np.ndarray):
        """`x` holds the passages of all documents; `starts` where each document begins."""
        p = self.parts
        h = np.tanh(x @ p["H"])
        v, u = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        logit = (v * u) @ p["w"]
        owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        e = np.exp(logit - np.maximum.reduceat(logit, starts)[owner])
        weight = e / np.add.reduceat(e, starts)[owner]
        pooled = np.add.reduceat(weight[:, None] * h, starts)
        return h, v, u, owner, weight, pooled, _sigmoid(pooled @ p["c"] + p["b"])

    def scores(self, x: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._forward(x, starts)[-1]

    def _gradients(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p = self.parts
        h, v, u, owner, weight, pooled, score = self._forward(x, starts)
        d = (score - y) / len(y)
        of_pooled = d[:, None] * p["c"]
        of_weight = (of_pooled[owner] * h).sum(axis=1)
        of_logit = weight * (of_weight - np.add.reduceat(weight * of_weight, starts)[owner])
        gated = of_logit[:, None] * p["w"]
        of_v, of_u = gated * u * (1 - v * v), gated * v * u * (1 - u)
        of_h = weight[:, None] * of_pooled[owner] + of_v @ p["V"].T + of_u @ p["U"].T
        return {"H": x.T @ (of_h * (1 - h * h)), "V": h.T @ of_v, "U": h.T @ of_u, "w": (v * u).T @ of_logit,
                "c": pooled.T @ d, "b": d.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], y: np.ndarray, epochs: int = 40, batch: int = 64, rate: float = 0.005) -> AttentionModel:
        """Minimize the log loss by Adam over mini-batches of documents."""
        rng, step = np.random.default_rng(11), 0
        first = {k: np.zeros_like(v) for k, v in self.parts.items()}
        second = {k: np.zeros_like(v) for k, v in self.parts.items()}
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for chosen in np.array_split(order, max(1, len(order) // batch)):
                x = np.concatenate([bags[k] for k in chosen])
                starts = np.cumsum([0, *(len(bags[k]) for k in chosen[:-1])])
                step += 1
                for name, g in self._gradients(x, starts, y[chosen]).items():
                    first[name] = 0.9 * first[name] + 0.1 * g
                    second[name] = 0.999 * second[name] + 0.001 * g * g
                    move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
                    self.parts[name] = (self.parts[name] - rate * move - 1e-5 * self.parts[name]).astype(np.float32)
        return self


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"good": batch["good"], "passages": pa.array(
            [passages(t.as_py()).astype(np.float16).tobytes() for t in batch["text"]], pa.binary())})


def _scored(batches: Iterator[pa.RecordBatch], model: AttentionModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for k in range(0, len(batch), 200):
            bags = [passages(t.as_py()) for t in batch["text"][k: k + 200]]
            out.append(model.scores(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])])))
        yield pa.record_batch({"doc": batch["doc"], "score": pa.array(np.concatenate(out) if out else [], pa.float64())})


def fit_passage_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", fit_documents: int = 4_000) -> AttentionModel:
    """Learn from documents labelled 1 (good) or 0; at most `fit_documents`, chosen by a hash of the id."""
    ship_package(docs.sparkSession)
    wanted = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(F.col(id_col).cast("long").alias("doc"), F.col(label_col).cast("double").alias("good"))
              .orderBy(F.xxhash64("doc"), "doc", "good").limit(fit_documents))
    rows = keyed_texts(docs, id_col, text_col).join(F.broadcast(wanted), "doc").select("good", "text").mapInArrow(
        _encoded, "good double, passages binary").toArrow()
    bags = [np.frombuffer(b.as_py(), dtype=np.float16).reshape(-1, WIDTH).astype(np.float32) for b in rows["passages"]]
    model = AttentionModel()
    return model.fit(bags, rows["good"].to_numpy()) if bags else model


def score_passage_quality(docs: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and `score` (0 to 1, higher is better) of every row; null and empty texts are one empty passage."""
    ship_package(docs.sparkSession)
    return keyed_texts(docs, id_col, text_col).mapInArrow(partial(_scored, model=model), "doc long, score double").withColumnRenamed(
        "doc", id_col)
