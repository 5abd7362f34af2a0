"""Document fingerprints by consistent weighted sampling.

A text is a bag of words weighted by how often they occur. For each of the
fingerprint's samples every word draws gamma-distributed numbers that depend on
the word and the sample only, and the word with the smallest resulting value is
chosen (Ioffe 2010). Two texts choose the same word and quantised weight with a
probability equal to their generalised Jaccard similarity, the sum of the
smaller over the sum of the larger weights, so the share of equal samples
estimates it with a standard error of at most ``0.5 / sqrt(samples)``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketeer.llm.hashing import lower_bytes, mixed, word_bounds, word_hashes

SLOTS = 1 << 15
WORDS_AT_ONCE = 1 << 12


class ConsistentSampler:
    """Draws the samples; remembers the numbers of recent words, at most ``SLOTS`` of them."""

    def __init__(self, samples: int):
        self.samples = samples
        self.seeds = mixed(np.arange(1, 5 * samples + 1, dtype=np.uint64)).reshape(5, samples)
        self.words = np.zeros(SLOTS, dtype=np.uint64)
        self.drawn = np.zeros((SLOTS, 3, samples), dtype=np.float32)
        self._store(np.zeros(1, dtype=np.uint64), np.zeros(1, dtype=np.int64))

    def _draw(self, words: np.ndarray) -> np.ndarray:
        u = [(mixed(words[:, None] ^ seed) >> np.uint64(40)).astype(np.float32) * np.float32(2 ** -24)
             + np.float32(2 ** -25) for seed in self.seeds]
        r = -np.log(u[0] * u[1])               # gamma with shape 2
        c = np.log(-np.log(u[2] * u[3]))       # logarithm of another
        return np.stack([r, c, u[4]], axis=1)

    def _store(self, words: np.ndarray, slots: np.ndarray) -> None:
        self.words[slots] = words
        self.drawn[slots] = self._draw(words)

    def _numbers(self, words: np.ndarray) -> np.ndarray:
        slots = (words & np.uint64(SLOTS - 1)).astype(np.int64)
        absent = np.flatnonzero(self.words[slots] != words)
        if len(absent):
            _, first = np.unique(slots[absent], return_index=True)
            self._store(words[absent[first]], slots[absent[first]])
        numbers = self.drawn[slots]
        clash = np.flatnonzero(self.words[slots] != words)  # two of these words share a slot
        if len(clash):
            numbers[clash] = self._draw(words[clash])
        return numbers

    def signature(self, text: str | None) -> np.ndarray:
        """One 16-bit value per sample; zero throughout for a text without words."""
        data = lower_bytes(text)
        words, weights = np.unique(word_hashes(data, *word_bounds(data)), return_counts=True)
        best = np.full(self.samples, np.inf, dtype=np.float32)
        chosen = np.zeros(self.samples, dtype=np.uint64)
        for k in range(0, len(words), WORDS_AT_ONCE):
            part = words[k:k + WORDS_AT_ONCE]
            r, c, b = self._numbers(part).transpose(1, 0, 2)
            level = np.floor(np.log(weights[k:k + WORDS_AT_ONCE, None]).astype(np.float32) / r + b)
            value = c - r * (level - b + 1)
            at = value.argmin(axis=0)
            column = np.arange(self.samples)
            better = value[at, column] < best
            best = np.where(better, value[at, column], best)
            chosen = np.where(better, part[at] + level[at, column].astype(np.int64).astype(np.uint64), chosen)
        if not len(words):
            return np.zeros(self.samples, dtype=np.uint16)
        return ((mixed(chosen) >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal samples: an estimate of the generalised Jaccard similarity."""
    return float((a == b).mean())


def hex_signature(signature: np.ndarray) -> str:
    return signature.astype(">u2").tobytes().hex()


def with_tail_replaced(text: str, other: str) -> str:
    """The last quarter of the characters replaced by the first as many of another text."""
    n = len(text) // 4
    return text[:len(text) - n] + other[:n]


FINGERPRINT_COLUMNS = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                       "near_edited double, near_next double")


def edit_robustness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    samples: int = 64) -> DataFrame:
    """Fingerprint every text, and measure how far an edit and an unrelated text move it.

    The edit replaces the last quarter of a text by the beginning of the next
    document in ascending order of ids; after the last comes the first. Null
    texts are empty. Rows with a null id have no place in the order: they get a
    fingerprint, and null for all that concerns edits. Rows that repeat an id
    stand next to each other, ordered by text.

    Texts are shuffled once, in ranges of ids. The first document of each range
    is also sent to the range before, so each range is worked through alone.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marks = source.agg(F.min("id").alias("low"), F.percentile_approx(
        "id", [k / ranges for k in range(1, ranges)], 100 * ranges).alias("cuts")).first()
    lowest = marks["low"]
    cuts = np.array(sorted(set(marks["cuts"] or []) - {lowest}), dtype=np.int64)

    @F.pandas_udf("array<struct<at: long, ahead: boolean>>")
    def ranges_of(ids: pd.Series) -> pd.Series:
        """The range of a document, and the range before it if it is the first."""
        def places(x):
            if pd.isna(x):
                return [(-1, False)]
            at = int(np.searchsorted(cuts, x, side="right"))
            first = at > 0 and cuts[at - 1] == x
            return [(at, False)] + [(at - 1, True)] * int(first) + [(len(cuts), True)] * int(x == lowest)
        return pd.Series([[{"at": at, "ahead": ahead} for at, ahead in places(x)] for x in ids.astype("Int64")])

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = ConsistentSampler(samples)
        waiting = None  # the last document, until its successor comes
        for batch in batches:
            out = []
            for at, ahead, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                if ahead and (waiting is None or waiting[0] != at):
                    continue  # a second successor
                text = text or ""
                signature = sampler.signature(text)
                if doc is None:
                    out.append((None, len(text), None, hex_signature(signature), None, None, None))
                    continue
                if waiting and waiting[0] == at:
                    out.append(_edited(sampler, *waiting[1:], text, signature))
                waiting = None if ahead else (at, doc, text, signature)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*out) if out else [()] * len(types), types)],
                names=names)

    names = ["id", *(c.split()[0] for c in FINGERPRINT_COLUMNS.split(", "))]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    dealt = (source.withColumn("to", F.explode(ranges_of("id")))
             .select("to.at", "to.ahead", "id", "text")
             .repartition("at").sortWithinPartitions("at", "ahead", "id", "text"))
    return dealt.mapInArrow(fingerprinted, f"id long, {FINGERPRINT_COLUMNS}").withColumnRenamed("id", id_col)


def _edited(sampler: ConsistentSampler, doc: int, text: str, signature: np.ndarray,
            following: str, following_signature: np.ndarray) -> tuple:
    """The result row of a document once the next one is known."""
    edited = with_tail_replaced(text, following)
    edited_signature = signature if edited == text else sampler.signature(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return (doc, len(text), digest, hex_signature(signature), hex_signature(edited_signature),
            likeness(signature, edited_signature), likeness(signature, following_signature))
