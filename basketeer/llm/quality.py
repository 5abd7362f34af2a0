"""Quality scores from compression: which dictionary makes a text smaller?

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad. A text that resembles the good text compresses better with
the good dictionary. The difference of the two compressed sizes, divided by the
size of the text, becomes a probability through a logistic curve fitted on
labelled rows that neither dictionary has seen.

A null text counts as empty. Empty texts give no evidence and get the share of
label 1 among the labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketeer.llm.labelled import labelled_sample
from basketeer.llm.logistic import fit_dense, sigmoid

BLOCK_BYTES = 1024


def _blocks(text: str | None) -> list[bytes]:
    """The whole text in blocks, so that a long text cannot become its own dictionary."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def _dictionary(texts: list[str], size: int) -> bytes:
    """Dictionary content: blocks spread evenly over the texts."""
    blocks = [b for t in texts for b in _blocks(t)]
    if not blocks:
        return b" " * 8
    step = max(1, len(blocks) * BLOCK_BYTES // size)
    return b"\n".join(blocks[::step])[:size]


def _terms(differences: np.ndarray) -> np.ndarray:
    """The curve's inputs: the size difference, the relative size, their squares and product."""
    d, r = differences.T
    return np.column_stack([d, r, d * d, r * r, d * r])


@dataclass(frozen=True)
class CompressionClassifier:
    """The two dictionaries and the calibration curve; small enough to send to every task."""

    good: bytes
    bad: bytes
    share: float
    curve: tuple[float, ...] = ()
    level: int = 3

    @staticmethod
    def fit(texts: list[str], labels: list[int], dictionary_bytes: int = 131072,
            level: int = 3) -> "CompressionClassifier":
        """Learn from labelled texts: half of them fill the dictionaries, half the curve.

        Where the rows for the curve have one label only, every text gets that
        label's share as its score.
        """
        y = np.asarray(labels, dtype=float)
        source = list(zip(texts[::2], labels[::2]))
        good = _dictionary([t for t, label in source if label == 1], dictionary_bytes)
        bad = _dictionary([t for t, label in source if label != 1], dictionary_bytes)
        model = CompressionClassifier(good, bad, float((y.sum() + 1) / (len(y) + 2)), (), level)
        if len(set(y[1::2])) < 2:
            return model
        curve = fit_dense(_terms(model.differences(texts[1::2])), y[1::2])
        return replace(model, curve=tuple(map(float, curve)))

    def differences(self, texts) -> np.ndarray:
        """Per text, relative to its size: size with the bad less the good dictionary, mean size."""
        packers = [self._packer(content) for content in (self.good, self.bad)]
        out = np.zeros((len(texts), 2))
        for i, text in enumerate(texts):
            blocks = _blocks(text)
            if blocks:
                raw = sum(map(len, blocks))
                with_good, with_bad = (sum(len(p.compress(b)) for b in blocks) for p in packers)
                out[i] = 10 * (with_bad - with_good) / raw, (with_good + with_bad) / (2 * raw)
        return out

    def _packer(self, content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=self.level)
        return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)

    def score(self, texts) -> np.ndarray:
        """Probability of label 1 for every text, 0 to 1."""
        if not self.curve:
            return np.full(len(texts), self.share)
        scores = sigmoid(_terms(self.differences(texts)) @ self.curve[:-1] + self.curve[-1])
        return np.where([bool(t) for t in texts], scores, self.share)


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                label_col: str = "quality", max_rows: int = 8000, **columns) -> CompressionClassifier:
    """Fit on at most ``max_rows`` labelled documents; see :func:`labelled_sample`."""
    return CompressionClassifier.fit(
        *labelled_sample(docs, labels, label_col, usable, max_rows=max_rows, **columns))


def quality_score(text: str | Column, model: CompressionClassifier) -> Column:
    """The probability that a text is good, from the whole text and nothing else."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score([t or "" for t in texts]))
    return scored(text)
