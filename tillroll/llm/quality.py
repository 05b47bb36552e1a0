"""Document quality by random-indexed word vectors and a small network.

Every word has a fixed sparse random code.  A word's vector is the sum of the
codes of its neighbours over the whole corpus, so words used alike get similar
vectors without any matrix to factorise.  A document is the mean and spread of
its words' vectors; a two-layer network, trained on labelled documents, turns
them into a probability whose temperature is calibrated on documents that the
training did not see.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import annotate, keep_rows

# Most labelled documents that the network is trained and calibrated on.
TRAINING_DOCUMENTS = 12_000
WORD_SLOTS = 8192
DIMENSIONS = 24
_CODE_LENGTH = 3
_TOKENS_AT_ONCE = 65_536

# Words, and runs of other visible characters.
_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")


class _Slots(dict):
    def __missing__(self, token: bytes) -> int:
        slot = crc32(token) % WORD_SLOTS
        if len(self) < 100_000:
            self[token] = slot
        return slot


_slots = _Slots()


def _tokens(text: str) -> np.ndarray:
    tokens = _TOKEN.findall(text.encode("utf-8"))
    return np.fromiter(map(_slots.__getitem__, tokens), dtype=np.int64, count=len(tokens))


def _codes() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of each slot's random code."""
    rng = np.random.default_rng(11)
    return rng.integers(0, DIMENSIONS, (WORD_SLOTS, _CODE_LENGTH)), rng.choice([-1.0, 1.0], (WORD_SLOTS, _CODE_LENGTH))


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Unit vectors of all word slots, from the neighbours of every word of
    every document.  Each task sums its own and Spark adds the sums up; the
    table has ``WORD_SLOTS`` rows whatever the corpus."""
    names = [f"d{i}" for i in range(DIMENSIONS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _codes()
        sums = np.zeros(WORD_SLOTS * DIMENSIONS)
        for batch in batches:
            for value in batch.column(0):
                tokens = _tokens(value.as_py() or "")
                for start in range(0, len(tokens), _TOKENS_AT_ONCE):
                    part = tokens[start : start + _TOKENS_AT_ONCE + 1]
                    words = np.concatenate([part[:-1], part[1:]])
                    neighbours = np.concatenate([part[1:], part[:-1]])
                    cells = words[:, None] * DIMENSIONS + places[neighbours]
                    np.add.at(sums, cells.ravel(), signs[neighbours].ravel())
        sums = sums.reshape(WORD_SLOTS, DIMENSIONS)
        used = np.flatnonzero(np.abs(sums).sum(axis=1))
        columns = [pa.array(used), *(pa.array(sums[used, i].astype(np.int64)) for i in range(DIMENSIONS))]
        yield pa.RecordBatch.from_arrays(columns, names=["slot", *names])

    parts = documents.select("text").mapInArrow(count, "slot long, " + ", ".join(f"{n} long" for n in names))
    rows = parts.groupBy("slot").agg(*(F.sum(n).alias(n) for n in names)).collect()
    vectors = np.zeros((WORD_SLOTS, DIMENSIONS), dtype=np.float32)
    for row in rows:
        vectors[row[0]] = row[1:]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(text: str, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the text's word vectors; zeros without words."""
    tokens = _tokens(text)
    total, squares = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
    for start in range(0, len(tokens), _TOKENS_AT_ONCE):
        part = vectors[tokens[start : start + _TOKENS_AT_ONCE]]
        total += part.sum(axis=0)
        squares += np.einsum("ij,ij->j", part, part)
    mean = total / max(len(tokens), 1)
    return np.concatenate([mean, np.sqrt(np.maximum(squares / max(len(tokens), 1) - mean**2, 0))])


@dataclass
class QualityModel:
    """Word vectors, feature scale, two layers of weights and temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, outer_bias = self.layers
        return np.tanh((features - self.centre) / self.scale @ inner + inner_bias) @ outer + outer_bias

    def score(self, text: str) -> float:
        logit = self.logits(pooled(text, self.vectors)) / self.temperature
        return float(1 / (1 + np.exp(-np.clip(logit, -40, 40))))


def _trained(vectors: np.ndarray, features: np.ndarray, labels: np.ndarray, hidden: int = 24, turns: int = 60) -> QualityModel:
    rng = np.random.default_rng(5)
    order = rng.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    x, y = features[used], labels[used]
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - centre) / scale
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(())]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(turns):
        for rows in np.array_split(rng.permutation(len(y)), max(len(y) // 64, 1)):
            inner = np.tanh(x[rows] @ weights[0] + weights[1])
            slope = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -40, 40))) - y[rows]) / len(rows)
            back = np.outer(slope, weights[2]) * (1 - inner**2)
            grads = [x[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), inner.T @ slope + 1e-4 * weights[2], slope.sum()]
            step += 1
            for i, grad in enumerate(grads):
                means[i] = 0.9 * means[i] + 0.1 * grad
                squares[i] = 0.99 * squares[i] + 0.01 * grad**2
                weights[i] = weights[i] - 0.01 * means[i] / (1 - 0.9**step) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
    model = QualityModel(vectors, centre, scale, (*weights[:3], float(weights[3])), 1.0)
    if len(held):
        logits, truth = model.logits(features[held]), labels[held]
        choices = np.geomspace(0.25, 8, 41)
        loss = [np.logaddexp(0, np.where(truth > 0.5, -logits, logits) / t).mean() for t in choices]
        model.temperature = float(choices[int(np.argmin(loss))])
    return model


def train_quality(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> QualityModel | None:
    """A model of ``labels.quality``, from at most ``limit`` labelled documents
    chosen by the hash of their id; None where no document is labelled.

    Documents whose id, as text, has a CRC-32 of remainder 1 by 3 are held out.
    The word vectors come from all documents, without their labels.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null").where(~held_out())
        .groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id")).limit(limit)
    )
    # At most ``limit`` pairs of numbers.
    examples = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(F.broadcast(chosen), "doc_id")
    vectors = word_vectors(documents)

    def features() -> Callable[[Iterator[str]], Iterable[tuple]]:
        return lambda texts: ((pooled(text, vectors).tolist(),) for text in texts)

    # Of rows that share an id, the one whose text has the smallest hash counts.
    rows = (
        annotate(examples, features, "features array<double>", keep=("doc_id", "quality", "text_hash"))
        .groupBy("doc_id", "quality").agg(F.min_by("features", "text_hash").alias("features")).collect()
    )
    if not rows:
        return None
    rows.sort(key=lambda row: row.doc_id)
    return _trained(vectors, np.array([row.features for row in rows]), np.array([float(row.quality) for row in rows]))


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _score(model: QualityModel | None) -> Callable[[str], float]:
    return model.score if model else lambda text: 0.5


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document with its chance of good quality.

    ``predicted`` is 1 from a ``score`` of 0.5 on.  A null or empty text is
    scored as one without words; without labelled documents every score is 0.5;
    a null id is not held out; repeated rows are scored each on their own, and
    further columns are ignored.
    """
    score = _score(train_quality(documents, labels))
    scored = annotate(documents, lambda: lambda texts: ((score(text),) for text in texts), "score double")
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose score is 0.5 or more."""
    score = _score(train_quality(documents, labels))
    return keep_rows(documents, lambda: lambda texts: (score(text) >= 0.5 for text in texts))
