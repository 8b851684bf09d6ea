"""Tell the language of whole texts from averaged subword embeddings.

Every run of three and of four bytes is hashed to a row of an embedding table.
A text is the average of its rows, which a linear softmax maps to languages.
Table and softmax are trained together by stochastic gradient descent in numpy,
on a bounded sample of labelled documents. A part of the sample is set aside to
calibrate: a temperature makes probabilities honest, and predictions below the
probability that keeps accepted ones ``precision`` right are marked as rejected.

A text that is NULL or has no letter is ``und`` with score 0 and rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.blocks import byte_view, text_blocks

BITS = 14
_CLEAN = np.full(256, 32, np.uint32)
_CLEAN[97:123] = _CLEAN[65:91] = np.arange(97, 123)
_CLEAN[128:] = np.arange(128, 256)


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(table row of each subword, first subword of each text); letters only, A-Z lower-cased.

    A space is put around each text, so even a letter gives a subword.
    """
    data, offsets = byte_view(texts)
    lengths = np.diff(offsets)
    starts = offsets[:-1] + 4 * np.arange(len(lengths))
    size = int(offsets[-1]) + 4 * len(lengths)
    padded = np.full(size + 3, 32, np.uint32)
    padded[np.arange(len(data)) + np.repeat(4 * np.arange(len(lengths)) + 1, lengths)] = _CLEAN[data]
    three = padded[:size] | padded[1 : size + 1] << 8 | padded[2 : size + 2] << 16
    four = three | padded[3 : size + 3] << 24
    rows = np.empty((size, 2), np.int32)
    for column, gram in enumerate((three, four)):
        rows[:, column] = (gram * np.uint32(2654435761) >> np.uint32(32 - BITS)) + (column << BITS)
    return rows.ravel(), 2 * starts


@dataclass(frozen=True)
class LanguageModel:
    """Scores of each subword for each language, and how to read their average."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        rows, first = subwords(texts)
        counts = np.diff(np.append(first, len(rows)))
        sums = np.add.reduceat(self.scores[rows], first, axis=0) if len(first) else np.zeros((0, len(self.bias)))
        return softmax((sums / counts[:, None] + self.bias) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    power = np.exp(scores - scores.max(axis=1, keepdims=True)) if scores.size else scores
    return power / power.sum(axis=1, keepdims=True)


def calibrate(scores: np.ndarray, truth: np.ndarray, precision: float) -> tuple[float, float]:
    """(temperature, threshold) from texts that took no part in training."""
    if not len(truth):
        return 1.0, 0.5
    right = lambda t: -np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    temperature = float(min(np.geomspace(0.05, 5, 60), key=right))
    found = softmax(scores / temperature)
    top = found.max(axis=1)
    order = np.argsort(-top, kind="stable")
    good = np.cumsum(found.argmax(axis=1)[order] == truth[order]) / np.arange(1, len(truth) + 1)
    enough = np.flatnonzero(good >= precision)
    return temperature, float(top[order][enough[-1]]) if len(enough) else 1.0


def train(
    samples: list[tuple[str, np.ndarray, np.ndarray]], width: int = 16, epochs: int = 5, rate: float = 2.0,
    precision: float = 0.99, seed: int = 7,
) -> LanguageModel:
    """Fit on (language, table rows, their shares of the text) of each sampled text."""
    languages = sorted({s[0] for s in samples}) or ["und"]
    code = {x: i for i, x in enumerate(languages)}
    truth = np.array([code[s[0]] for s in samples], np.int64)
    random = np.random.default_rng(seed)
    table = random.normal(0, 0.1, (2 << BITS, width))
    weights = random.normal(0, 0.1, (width, len(languages)))
    bias = np.zeros(len(languages))
    held, taught = np.split(random.permutation(len(samples)), [len(samples) // 5])

    def average(batch: np.ndarray) -> tuple[np.ndarray, ...]:
        rows = np.concatenate([samples[i][1] for i in batch])
        share = np.concatenate([samples[i][2] for i in batch])
        owner = np.repeat(np.arange(len(batch)), [len(samples[i][1]) for i in batch])
        starts = np.searchsorted(owner, np.arange(len(batch)))
        return rows, share, owner, np.add.reduceat(table[rows] * share[:, None], starts, axis=0)

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(random.permutation(taught), max(1, len(taught) // 16)):
            if not len(batch):
                continue
            rows, share, owner, mean = average(batch)
            error = softmax(mean @ weights + bias)
            error[np.arange(len(batch)), truth[batch]] -= 1
            error /= len(batch)
            back = error @ weights.T
            weights -= step * mean.T @ error
            bias -= step * error.sum(axis=0)
            # The share of a subword is tiny, so its row learns in proportion to the text's length.
            change = back[owner] * (share * 500)[:, None]
            for column in range(width):
                table[:, column] -= step * np.bincount(rows, change[:, column], len(table))
    scores = [average(held[i : i + 256])[3] @ weights + bias for i in range(0, len(held), 256)]
    temperature, threshold = calibrate(np.concatenate(scores or [np.zeros((0, len(bias)))]), truth[held], precision)
    return LanguageModel(languages, (table @ weights).astype(np.float32), bias, temperature, threshold)


def fit_language_model(labelled: DataFrame, sample_rows: int = 3000) -> LanguageModel:
    """Train on ``sample_rows`` documents at most; ``labelled`` has doc_id, text and lang."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, first = subwords(batch.column("text"))
            found = [np.unique(x, return_counts=True) for x in np.split(rows, first[1:])]
            yield pa.record_batch(
                [batch.column("lang"), pa.array([r.astype("<i4").tobytes() for r, _ in found]),
                 pa.array([(n / n.sum()).astype("<f4").tobytes() for _, n in found])],
                names=["lang", "subwords", "shares"],
            )

    usable = labelled.where("doc_id is not null and text is not null and lang is not null")
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = usable.select("doc_id", "text", "lang").join(F.broadcast(chosen.distinct()), "doc_id")
    found = rows.mapInArrow(count, "lang string, subwords binary, shares binary").collect()
    found.sort(key=lambda r: (r[0], bytes(r[1])))
    return train([(r[0], np.frombuffer(r[1], "<i4"), np.frombuffer(r[2], "<f4")) for r in found])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for each row of ``docs`` (doc_id long, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for block in text_blocks(batches, "text", 1 << 20):
            chance = model.probabilities(block.column("text"))
            letters = np.array([any(map(str.isalpha, t.as_py() or "")) for t in block.column("text")], bool)
            best = chance.argmax(axis=1)
            score = np.where(letters, chance.max(axis=1), 0.0)
            names = np.where(letters, np.array(model.languages, object)[best], "und")
            yield pa.record_batch(
                [block.column("doc_id"), pa.array(names, pa.string()), pa.array(score, pa.float64()),
                 pa.array(letters & (score >= model.threshold))],
                names=["doc_id", "lang_pred", "score", "accepted"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean"
    )
