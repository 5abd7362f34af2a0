"""Toxicity scores: a linear classifier on character n-grams.

Every n-gram gets the log ratio of its frequency in toxic and in clean labelled
text (naive Bayes). A logistic regression then learns on these ratios instead of
on plain occurrences, which works well for short and for long texts.

A null text counts as empty; an empty text gets the score of the intercept alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketeer.llm.labelled import labelled_sample
from basketeer.llm.logistic import fit_sparse, sigmoid

ORDERS = (3, 4, 5)
BUCKETS = 1 << 20


def ngram_buckets(text: str | None) -> np.ndarray:
    """The bucket of every character n-gram of the lower-cased text, repeats included."""
    codes = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-32-le", "surrogatepass"),
                          dtype=np.uint32)
    found, h = [], np.zeros(len(codes) + 1, dtype=np.uint32)
    for n in range(1, max(ORDERS) + 1):
        # the hash of n characters extends that of the first n - 1
        h = (h[:-1] ^ codes[n - 1:]) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        if n in ORDERS:
            found.append(h & np.uint32(BUCKETS - 1))
        if len(h) < 2:
            break
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint32)


@dataclass(frozen=True)
class NgramClassifier:
    """Weights of the n-grams that tell the classes apart, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    @staticmethod
    def fit(texts: list[str], labels: list[int], features: int = 5000,
            smoothing: float = 1.0, ridge: float = 1e-3) -> "NgramClassifier":
        y = np.asarray(labels, dtype=float)
        if len(set(y)) < 2:
            share = (y.sum() + 1) / (len(y) + 2)
            return NgramClassifier(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
        total, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
        for text, label in zip(texts, y):
            found = np.unique(ngram_buckets(text))
            total[found] += 1
            toxic[found] += label
        clean = total - toxic
        ratio = np.log((toxic + smoothing) / (y.sum() + 2 * smoothing)) \
            - np.log((clean + smoothing) / ((1 - y).sum() + 2 * smoothing))
        # n-grams whose ratio stands out from chance the most
        balance = (1 - y).sum() / y.sum()
        strength = np.abs(ratio) * np.sqrt(np.minimum(toxic + smoothing, clean + smoothing * balance))
        strength[total < 3] = 0
        chosen = np.sort(np.argsort(-strength, kind="stable")[:features])
        chosen = chosen[strength[chosen] > 0]
        place = np.full(BUCKETS, -1)
        place[chosen] = np.arange(len(chosen))
        # a second pass keeps the chosen n-grams only, so that long texts need little memory
        kept = []
        for text in texts:
            found = place[ngram_buckets(text)]
            kept.append(np.unique(found[found >= 0]))
        rows, at = np.repeat(np.arange(len(texts)), [len(k) for k in kept]), np.concatenate(kept)
        weights, intercept = fit_sparse(rows, at, ratio[chosen][at], y, len(chosen), ridge)
        return NgramClassifier(chosen, weights * ratio[chosen], intercept)

    def score(self, texts) -> np.ndarray:
        table = np.zeros(BUCKETS, dtype=np.float32)
        table[self.buckets] = self.weights
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            found = ngram_buckets(text)
            found = np.unique(found[table[found] != 0])
            out[i] = table[found].sum(dtype=float)
        return sigmoid(out + self.intercept)


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                 label_col: str = "toxic", max_rows: int = 5000, **columns) -> NgramClassifier:
    """Fit on at most ``max_rows`` labelled documents; see :func:`labelled_sample`."""
    return NgramClassifier.fit(
        *labelled_sample(docs, labels, label_col, usable, max_rows=max_rows, **columns))


def toxicity_score(text: str | Column, model: NgramClassifier) -> Column:
    """The probability that a text is toxic, from the whole text and nothing else."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts))
    return scored(text)
