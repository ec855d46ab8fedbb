"""Quality scores from a linear support vector machine over n-gram indicators scaled by naive Bayes ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.toxicity import held_out

BUCKETS = 1 << 20
#: Distinct words whose hashes a worker remembers.
REMEMBERED_WORDS = 1 << 19
_ORDERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_REPEATED = np.uint64(0x27D4EB2F165667C5)


def _kind(letter: str) -> str:
    return "A" if letter.isupper() else "a" if letter.isalpha() else "0" if letter.isdigit() else letter


def word_shape(word: str) -> str:
    """Kinds of a word's characters without repetition: `Of%%%` is `Aa%`, and `1,024` is `0,0`."""
    return "".join(kind for kind, _ in groupby(map(_kind, word)))


def _stable(texts: list[str]) -> np.ndarray:
    """64-bit hashes that are the same in every process."""
    return pd.util.hash_array(np.array(texts, dtype=object), categorize=False)


class NgramIndicators:
    """Hash buckets of the n-grams that occur in a text.

    These are single lower-cased words and pairs of them, and one to three successive word shapes, where a word that repeats the one
    before it has a shape of its own.
    """

    def __init__(self) -> None:
        self.known: dict[str, int] = {}
        self.hashes = np.zeros((2, 1024), np.uint64)

    def _numbers(self, words: list[str]) -> np.ndarray:
        new = list({w for w in words if w not in self.known})
        if new:
            at = len(self.known)
            if at + len(new) > self.hashes.shape[1]:
                self.hashes = np.concatenate([self.hashes, np.zeros((2, at + len(new)), np.uint64)], axis=1)
            self.known.update(zip(new, range(at, at + len(new)), strict=True))
            self.hashes[0, at : at + len(new)] = _stable([w.lower() for w in new])
            self.hashes[1, at : at + len(new)] = _stable([word_shape(w) for w in new])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def __call__(self, text: str | None) -> np.ndarray:
        if len(self.known) > REMEMBERED_WORDS:
            self.__init__()
        words = (text or "").split()
        if not words:
            return np.zeros(0, np.int32)
        numbers = self._numbers(words)
        word, shape = self.hashes[:, numbers]
        shape = np.where(np.append(False, word[1:] == word[:-1]), _REPEATED, shape)
        grams = [word, word[:-1] * _ORDERS[0] + word[1:] * _ORDERS[1]]
        grams += [shape * _ORDERS[2], shape[:-1] * _ORDERS[1] + shape[1:] * _ORDERS[2]]
        grams += [shape[:-2] * _ORDERS[0] + shape[1:-1] * _ORDERS[1] + shape[2:] * _ORDERS[2]]
        mixed = np.concatenate(grams)
        mixed = (mixed ^ (mixed >> np.uint64(33))) * _ORDERS[0]
        return np.unique((mixed >> np.uint64(44)).astype(np.int32))


@dataclass
class QualityModel:
    """Weights per bucket, already times the bucket's ratio, and the sigmoid that turns margins into probabilities."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, buckets: np.ndarray) -> float:
        ratios = self.ratios[buckets]
        return float(self.weights[buckets] @ ratios / max(np.sqrt(ratios @ ratios), 1e-12)) + self.bias

    def score(self, buckets: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(buckets) + self.shift, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray, least: int = 2, smoothing: float = 1.0) -> np.ndarray:
    """Log ratio of each bucket's share among the good and the bad texts; 0 for buckets in fewer than `least` texts."""
    counts = np.zeros((2, BUCKETS))
    for buckets, label in zip(rows, good, strict=True):
        counts[int(label), buckets] += 1
    shares = counts + smoothing
    ratios = np.log(shares[1] / shares[1].sum()) - np.log(shares[0] / shares[0].sum())
    return np.where(counts.sum(axis=0) >= least, ratios, 0.0)


def fit_svm(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, rounds: int = 12, seed: int = 3) -> QualityModel:
    """Minimise the squared hinge loss of scaled, unit-length indicator rows by dual coordinate descent.

    Both classes weigh the same in total.  The bias is the weight of a constant input.  It ends when a round changes the dual
    values by less than 1 % in all, or after `rounds`.
    """
    ratios = log_count_ratios(rows, good)
    signs = np.where(good > 0, 1.0, -1.0)
    rows = [buckets[ratios[buckets] != 0] for buckets in rows]
    values = [ratios[buckets] for buckets in rows]
    values = [v / max(np.sqrt(v @ v), 1e-12) for v in values]
    share = np.where(good > 0, (good > 0).mean(), (good <= 0).mean())
    slack = share / cost
    weights, bias, dual = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        change = 0.0
        for i in rng.permutation(len(rows)).tolist():
            at, x, sign = rows[i], values[i], signs[i]
            slope = sign * (weights[at] @ x + bias) - 1 + slack[i] * dual[i]
            moved = max(dual[i] - slope / (x @ x + 1 + slack[i]), 0.0) - dual[i]
            if moved:
                change += abs(moved)
                dual[i] += moved
                weights[at] += moved * sign * x
                bias += moved * sign
        if change <= 0.01 * dual.sum():
            break
    return QualityModel(ratios, weights, bias)


def _sigmoid(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through margins and labels, softened as if each class had one more text."""
    n1, n0 = good.sum(), len(good) - good.sum()
    target = np.where(good > 0, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, b = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (target - p) - 1e-6 * b)
        b += np.clip(step, -5, 5)
    return max(float(b[0]), 0.0), float(b[1])


def train(rows: list[np.ndarray], good: np.ndarray, folds: int = 3) -> QualityModel:
    """Fit the machine, and its sigmoid on margins of texts that it had not seen.  With one class only, its share is the score."""
    good = np.asarray(good, float)
    if min(good.sum(), len(good) - good.sum()) < folds:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 1.0, float(np.log(share / (1 - share))))
    place = np.zeros(len(good), int)
    for label in (0, 1):
        place[good == label] = np.arange((good == label).sum()) % folds
    margins = np.zeros(len(good))
    for fold in range(folds):
        part = fit_svm([r for r, p in zip(rows, place, strict=True) if p != fold], good[place != fold])
        for i in np.flatnonzero(place == fold):
            margins[i] = part.margin(rows[i])
    model = fit_svm(rows, good)
    model.slope, model.shift = _sigmoid(margins, good)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, max_training_rows: int = 6000, folds: int = 3, held_fold: int = 1) -> DataFrame:
    """Score every whole document for quality between 0 and 1.

    labels holds (doc_id, quality 0/1); null labels are ignored, and of repeated ones all count.  The machine learns from at most
    max_training_rows labelled documents, chosen by a hash of their id, none of them held out (crc32 of the id as text leaves held_fold
    when divided by folds).  Only the text is an input of the score.  Returns doc_id, held_out, score and predicted
    (score >= 0.5), one row per document; a null or empty text gets the score of a text without known n-grams.
    """

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        indicators = NgramIndicators()
        for texts in batches:
            yield pd.Series([indicators(t).tobytes() for t in texts], dtype=object)

    held = held_out(F.col("doc_id"), folds, held_fold)
    chosen = labels.where("quality is not null").where(~held).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "quality")), "doc_id")
    seen = texts.select(packed("text").alias("buckets"), "quality").toPandas()
    model = train([np.frombuffer(b, np.int32) for b in seen["buckets"]], seen["quality"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        indicators = NgramIndicators()
        for texts in batches:
            yield pd.Series([shared.value.score(indicators(t)) for t in texts], dtype="float64")

    scored = docs.select("doc_id", held.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
