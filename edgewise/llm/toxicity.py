"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20
_TERM = re.compile(r"[^\W\d_]+")


def hashed_terms(text: str | None) -> np.ndarray:
    """Sorted distinct hash buckets of a text's lower-cased letter runs."""
    terms = set(_TERM.findall((text or "").lower()))
    return np.unique(np.fromiter((zlib.crc32(t.encode("utf-8", "replace")) % BUCKETS for t in terms), np.int32, len(terms)))


@dataclass
class FactorizationMachine:
    """bias + sum of weights + pairwise interactions of the hash buckets that a text contains."""

    bias: float
    slots: np.ndarray  #: bucket to row of weights and factors; the last row stands for all other buckets
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray) -> float:
        rows = self.slots[terms]
        rows = rows[rows < len(self.weights)]
        total = self.factors[rows].sum(axis=0)
        pairs = 0.5 * (total @ total - (self.factors[rows] ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[rows].sum() + pairs, -30, 30))))


def _telling_buckets(terms: list[np.ndarray], toxic: np.ndarray, least: float, most: int) -> np.ndarray:
    """Buckets whose presence goes with the label: likelihood-ratio statistic of at least `least`, best first."""
    n, n1 = len(toxic), toxic.sum()
    both = np.bincount(np.concatenate([t for t, y in zip(terms, toxic, strict=True) if y] or [np.zeros(0, np.int64)]), minlength=BUCKETS)
    seen = np.bincount(np.concatenate(terms), minlength=BUCKETS)
    statistic = np.zeros(BUCKETS)
    for count, row, column in ((both, seen, n1), (seen - both, seen, n - n1), (n1 - both, n - seen, n1), (n - n1 - seen + both, n - seen, n - n1)):
        with np.errstate(divide="ignore", invalid="ignore"):
            statistic += np.where(count > 0, 2 * count * np.log(count * n / (row * column)), 0)
    best = np.argsort(-statistic, kind="stable")[:most]
    return np.sort(best[statistic[best] >= least])


def train(terms: list[np.ndarray], toxic: np.ndarray, rank: int = 4, steps: int = 400, decay: float = 0.01, least: float = 15.0, most: int = 1024) -> FactorizationMachine:
    """Fit the machine to labelled texts by full-batch Adam on the logistic loss.

    Only buckets that go with the label (likelihood-ratio statistic of at least `least`, `most` of them) get a
    weight and `rank` factors; the others add nothing, so long texts are not judged by their length.  With one
    class only, the bias alone carries the score.
    """
    toxic = np.asarray(toxic, float)
    chosen = _telling_buckets(terms, toxic > 0, least, most) if 0 < toxic.sum() < len(toxic) else np.zeros(0, np.int64)
    slots = np.full(BUCKETS, len(chosen), np.int32)
    slots[chosen] = np.arange(len(chosen))
    x = np.zeros((len(terms), len(chosen) + 1))
    for i, t in enumerate(terms):
        x[i, slots[t]] = 1
    x = x[:, :-1]
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    start = np.random.default_rng(5).normal(0, 0.05, (len(chosen), rank))
    params = [np.array([np.log(share / (1 - share))]), np.zeros(len(chosen)), start]
    means, squares = [[np.zeros_like(p) for p in params] for _ in range(2)]
    for step in range(1, steps + 1 if len(chosen) else 1):
        bias, weights, factors = params
        total = x @ factors
        raw = bias + x @ weights + 0.5 * ((total**2).sum(1) - x @ (factors**2).sum(1))
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic) / len(toxic)
        pull = x.T @ error
        slopes = [error.sum(keepdims=True), pull, x.T @ (error[:, None] * total) - factors * pull[:, None]]
        for i, slope in enumerate(slopes):
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.999 * squares[i] + 0.001 * slope**2
            move = means[i] / (1 - 0.9**step) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
            params[i] = params[i] * (1 - 0.05 * decay * (i > 0)) - 0.05 * move
    return FactorizationMachine(float(params[0][0]), slots, params[1], params[2])


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """True for the rows that never serve for learning: crc32 of the id as text leaves `fold` when divided by `folds`."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_training_rows: int = 8000, folds: int = 5) -> DataFrame:
    """Score every whole document for toxicity between 0 and 1.

    labels holds (doc_id, toxic 0/1); null labels are ignored.  The machine learns from at most
    max_training_rows labelled documents, chosen by a hash of their id, none of them held out.  Only the
    text is an input of the score.  Returns doc_id, held_out, score and predicted (score >= 0.5), one
    row per document; a null or empty text gets the score of a text without telling terms.
    """

    @F.pandas_udf("binary")
    def packed_terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: hashed_terms(t).tobytes(), na_action=None)

    order = F.xxhash64("doc_id")
    chosen = labels.where("toxic is not null").where(~held_out(F.col("doc_id"), folds)).orderBy(order, "doc_id").limit(max_training_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")
    rows = texts.select(packed_terms("text").alias("terms"), "toxic").toPandas()
    terms = [np.frombuffer(t, np.int32) for t in rows["terms"]]
    machine = docs.sparkSession.sparkContext.broadcast(train(terms, rows["toxic"].to_numpy()) if terms else train([np.zeros(0, np.int32)], np.zeros(1)))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = machine.value
        for texts in batches:
            yield pd.Series([model.score(hashed_terms(t)) for t in texts], dtype="float64")

    scored = docs.select("doc_id", held_out(F.col("doc_id"), folds).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
