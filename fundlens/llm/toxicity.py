"""Predict how severe the toxic language of a text is, by cumulative-link ordinal regression.

Grades run from 0 (clean) upwards. One weight per word is shared by all grades;
ordered thresholds on the weighted sum of a text's words give the chance that
the grade is at least 1, 2 and so on, and the sum of these chances is the
expected severity. The weights are fitted in numpy on a bounded sample of
labelled documents, with a light penalty: each language has toxic words of its
own, which are rare overall but telling. The chance from which a text counts as toxic
comes from documents that the scoring model was not fitted on.

Labels that only say toxic or not are graded by the number of different words
that are typical of toxic documents: those with more than the median get 2.

Words are runs of letters, with A-Z lower-cased. A NULL text, or one without
words, gets the severity of a text without telling words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.blocks import byte_view, range_hashes, text_blocks

BITS = 22
LEAST_DOCS = 4
FOLDS = 4
LUCK = 0.05
_LETTER = np.zeros(256, np.uint8)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, hashed word) for every word of each text."""
    data, offsets = byte_view(texts)
    letters = _LETTER[data]
    inside = letters > 0
    new = inside.copy()
    new[1:] &= ~inside[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    new[first] = inside[first]
    starts = np.flatnonzero(new)
    gaps = np.append(np.flatnonzero(~inside), len(data))
    ends = np.minimum(gaps[np.searchsorted(gaps, starts)], offsets[np.searchsorted(offsets, starts, side="right")])
    words = range_hashes(letters, starts, ends) >> np.uint64(64 - BITS)
    return np.searchsorted(offsets, starts, side="right") - 1, words.astype(np.int64)


@dataclass(frozen=True)
class SeverityModel:
    """Weights of the telling words, the threshold of each grade and the chance from which texts are toxic."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    reject_from: float

    def chances(self, texts: pa.Array) -> np.ndarray:
        """For each text the chance of a grade of at least 1, 2, ..."""
        text, word = hashed_words(texts)
        at = np.minimum(np.searchsorted(self.words, word), max(len(self.words) - 1, 0))
        hit = self.words[at] == word if len(self.words) else np.zeros(len(word), bool)
        pair = np.unique(text[hit] * max(len(self.words), 1) + at[hit])
        sums = np.bincount(pair // max(len(self.words), 1), self.weights[pair % len(self.words)] if len(pair) else None, len(texts))
        return sigmoid(sums[:, None] - self.thresholds)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def severity_grades(
    toxic: np.ndarray, doc: np.ndarray, word: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """(grade of each document, which words are typical of toxic ones) from toxic or not and words."""
    bad = np.bincount(word[toxic[doc]], minlength=size)
    good = np.bincount(word[~toxic[doc]], minlength=size)
    # A word is typical if so many of its documents are toxic that luck won't do it for any of the words.
    share = np.clip(toxic.mean() if len(toxic) else 0.5, 1e-6, 1 - 1e-6)
    part = np.clip(bad / np.maximum(bad + good, 1), 1e-9, 1 - 1e-9)
    surprise = (bad + good) * (part * np.log(part / share) + (1 - part) * np.log((1 - part) / (1 - share)))
    typical = (part > share) & (surprise > np.log(max(size, 1) / LUCK))
    hits = np.bincount(doc[typical[word]], minlength=len(toxic))
    middle = np.median(hits[toxic & (hits > 0)]) if (toxic & (hits > 0)).any() else 0
    return toxic.astype(int) + (toxic & (hits > middle)), typical


def fit_cumulative_link(
    grade: np.ndarray, doc: np.ndarray, word: np.ndarray, size: int, penalty: float, turns: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """(weights, thresholds) by proximal gradient descent with momentum.

    ``doc`` and ``word`` list which word occurs in which document. A word can add
    to the severity of a text but not take from it.
    """
    top = int(grade.max(initial=0)) or 1
    n = max(len(grade), 1)
    share = np.clip([(grade >= j).mean() if len(grade) else 0.5 for j in range(1, top + 1)], 1e-4, 1 - 1e-4)
    thresholds = np.log(1 - share) - np.log(share)
    weights = before = np.zeros(size)
    scale = 1 / np.maximum(np.bincount(word, minlength=size) / n, 1e-3)
    rate = 0.2
    for turn in range(turns if len(grade) else 0):
        ahead = weights + turn / (turn + 3) * (weights - before)
        total = np.bincount(doc, ahead[word], n)
        reach = np.concatenate([np.ones((n, 1)), sigmoid(total[:, None] - thresholds), np.zeros((n, 1))], axis=1)
        slope = reach * (1 - reach)
        row = np.arange(n)
        chance = np.maximum(reach[row, grade] - reach[row, grade + 1], 1e-9)
        pull = (slope[row, grade] - slope[row, grade + 1]) / chance
        gain = np.bincount(word, pull[doc], size) / n
        before, weights = weights, ahead + rate * scale * gain
        weights = np.maximum(weights - rate * scale * penalty, 0)
        lower = np.bincount(grade, slope[row, grade] / chance, top + 2)[1 : top + 1]
        upper = np.bincount(grade + 1, slope[row, grade + 1] / chance, top + 2)[1 : top + 1]
        # Steps follow the curvature, as few texts are near a threshold.
        thresholds = np.maximum.accumulate(thresholds + rate * (upper - lower) / np.maximum(slope.sum(0)[1:-1], 1))
    return weights, thresholds


def best_cut(chance: np.ndarray, toxic: np.ndarray) -> float:
    """The chance from which to reject, so that mistakes are fewest; above 1 if rejecting never pays."""
    values, at = np.unique(-chance, return_inverse=True)
    right = np.cumsum(np.bincount(at, toxic, len(values)))
    wrong = np.cumsum(np.bincount(at, ~toxic, len(values)))
    gain = right - wrong
    if gain.max(initial=0) <= 0:
        return 2.0
    last = int(gain.argmax())
    below = -values[last + 1] if last + 1 < len(values) else 0.0
    return float((below - values[last]) / 2)


def fit_words(toxic: np.ndarray, doc: np.ndarray, word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(weight of each word, thresholds); words that aren't typical of toxic documents weigh nothing."""
    grade, typical = severity_grades(toxic, doc, word, size)
    keep = typical[word]
    column = (np.cumsum(typical) - 1)[word[keep]]
    weights = np.zeros(size)
    weights[typical], thresholds = fit_cumulative_link(grade, doc[keep], column, int(typical.sum()), penalty=1e-4)
    return weights, thresholds


def held_out_chances(toxic: np.ndarray, doc: np.ndarray, word: np.ndarray, size: int) -> np.ndarray:
    """The chance that each document is toxic, by a model fitted on the documents of other folds."""
    fold = np.arange(len(toxic)) % FOLDS
    chance = np.zeros(len(toxic))
    for i in range(FOLDS):
        others = fold != i
        number, keep = np.cumsum(others) - 1, others[doc]
        weights, thresholds = fit_words(toxic[others], number[doc[keep]], word[keep], size)
        sums = np.bincount(doc, weights[word], len(toxic))
        chance[~others] = sigmoid(sums - thresholds[0])[~others]
    return chance


def fit_severity_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> SeverityModel:
    """Fit on ``sample_rows`` labelled documents at most.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1). Rows
    with a NULL in these columns are left out.
    """

    def collect_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            text, word = hashed_words(block.column("text"))
            pair = np.unique(text << BITS | word)
            parts = np.split((pair & (1 << BITS) - 1).astype("<i4"), np.searchsorted(pair >> BITS, np.arange(1, block.num_rows)))
            yield pa.record_batch(
                [block.column("doc_id"), block.column("toxic"), pa.array([p.tobytes() for p in parts])],
                names=["doc_id", "toxic", "words"],
            )

    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = rows.mapInArrow(collect_words, "doc_id long, toxic int, words binary").collect()
    found.sort(key=lambda r: (r[0], bytes(r[2])))
    # Near copies share their smallest hashes; only one of them may vote, or their rare words would look telling.
    found = list({bytes(r[2][:16]): r for r in found}.values())
    lists = [np.frombuffer(r[2], "<i4") for r in found]
    words, column = np.unique(np.concatenate([*lists, np.zeros(0, np.int32)]), return_inverse=True)
    doc = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    common = np.bincount(column, minlength=len(words)) >= LEAST_DOCS
    keep = common[column] if len(words) else np.zeros(0, bool)
    doc, column, words = doc[keep], (np.cumsum(common) - 1)[column[keep]], words[common].astype(np.int64)
    toxic = np.array([r[1] > 0 for r in found], bool)
    weights, thresholds = fit_words(toxic, doc, column, len(words))
    chance = held_out_chances(toxic, doc, column, len(words))
    telling = weights > 0
    return SeverityModel(words[telling], weights[telling], thresholds, best_cut(chance, toxic))


def predict_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """(doc_id, severity, toxic) for each row of ``docs`` (doc_id long, text).

    ``severity`` is the expected grade; a document is ``toxic`` if the chance of
    a grade of 1 or more reaches the model's ``reject_from``.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            chance = model.chances(block.column("text"))
            yield pa.record_batch(
                [block.column("doc_id"), pa.array(chance.sum(axis=1)), pa.array(chance[:, 0] >= model.reject_from)],
                names=["doc_id", "severity", "toxic"],
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, severity double, toxic boolean")
