"""Language model scores from a lattice of subword pieces.

Every word is a lattice: it can be spelled by any chain of pieces of an existing
unigram vocabulary, or be taken whole if the training documents hold it. The
forward recursion adds up all these ways in log space, so the score is the
marginal probability of the text and not that of its best segmentation. Words
are independent, so a document's log probability is a sum over its words.

Whole words weigh as often as the training documents hold them, less an absolute
discount; the discounted mass goes to the spellings. The vocabulary's scores say
how likely pieces are at first. They are then fitted by expectation maximisation
to the words seen once, which are the best likeness of words never seen.

Words are runs of bytes other than space and the control characters 9 to 13,
with A-Z in lower case; each text ends with one end token. A null text is empty.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketeer.llm.hashing import lower_bytes
from basketeer.llm.pieces import MARK, Vocabulary, arcs, by_length
from basketeer.session import scratch_path

HEAD_WORDS = 100_000
HEAD_WORD_BYTES = 64
CHARACTERS = math.log(1 << 20)


class PieceLattice:
    """Sums over all spellings of words; ``weights`` are log probabilities, the last for unknown characters."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray):
        self.vocabulary, self.weights = vocabulary, weights

    @staticmethod
    def first_weights(vocabulary: Vocabulary) -> np.ndarray:
        scores = np.r_[vocabulary.scores, vocabulary.unknown_score]
        return scores - np.logaddexp.reduce(scores)

    def _forward(self, codes: np.ndarray):
        rows, length = codes.shape
        total = np.full((length + 1, rows), -np.inf)
        total[0] = 0
        passed = []
        for start, end, at, piece in arcs(self.vocabulary, codes):
            weight = self.weights[piece] - np.where(piece < 0, CHARACTERS, 0)
            total[end, at] = np.logaddexp(total[end, at], total[start, at] + weight)
            passed.append((start, end, at, piece, weight))
        return total, passed

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        out = np.zeros(len(words))
        for places, codes in by_length([MARK + w for w in words]):
            out[places] = self._forward(codes)[0][-1]
        return out

    def expected_uses(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is used, over all spellings by their probability."""
        uses = np.zeros(len(self.weights))
        for _, codes in by_length([MARK + w for w in words]):
            total, passed = self._forward(codes)
            after = np.full_like(total, -np.inf)
            after[-1] = 0
            for start, end, at, piece, weight in reversed(passed):
                through = weight + after[end, at]
                after[start, at] = np.logaddexp(after[start, at], through)
                share = np.exp(np.minimum(total[start, at] + through - total[-1, at], 0))
                uses += np.bincount(piece % len(uses), share, minlength=len(uses))
        return uses


@dataclass(frozen=True)
class CorpusModel:
    """What the training documents hold in total, and the table of words with count and log probability."""

    words: DataFrame
    train_tokens: int
    distinct: int
    documents: int

    def base(self, count: Column) -> Column:
        """log10 of the add-one estimate for a token of that training count."""
        return F.log10((count + 1) / F.lit(float(self.train_tokens + self.distinct + 1)))


def _word_counts(docs: DataFrame, held_out: Column, text_col: str) -> DataFrame:
    """``word, n`` with n from training documents only; words of other documents have n = 0."""
    source = docs.select(F.coalesce(held_out, F.lit(False)).alias("held"), F.col(text_col).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for held, text in zip(batch.column("held").to_pylist(), batch.column("text")):
                words = lower_bytes(text.as_py()).split()
                if held:
                    found.update(dict.fromkeys(words, 0))
                else:
                    found.update(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                names=["word", "n"])

    return source.mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _fitted_weights(once: DataFrame, vocabulary, rounds: int) -> np.ndarray:
    """Piece weights after some rounds of expectation maximisation over the words in ``once``."""
    weights = PieceLattice.first_weights(vocabulary.value)
    for _ in range(rounds):
        def uses(batches: Iterator[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            lattice, total = PieceLattice(vocabulary.value, weights), np.zeros(len(weights))
            for batch in batches:
                total += lattice.expected_uses(batch.column("word").to_pylist())
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["piece", "uses"])

        found = once.select("word").mapInArrow(uses, "piece long, uses double") \
            .groupBy("piece").agg(F.sum("uses").alias("uses")).collect()
        total = np.exp(weights)  # as if the first weights had been seen once
        for row in found:
            total[row["piece"]] += row["uses"]
        weights = np.log(np.maximum(total, 1e-12) / total.sum())
        weights[PieceLattice.first_weights(vocabulary.value) == -np.inf] = -np.inf
    return weights


def fit_corpus_model(docs: DataFrame, vocabulary_path: str, held_out: Column, text_col: str = "text",
                     rounds: int = 2) -> CorpusModel:
    """Learn from all documents for which ``held_out`` is not true."""
    spark = docs.sparkSession
    vocabulary = Vocabulary.read(vocabulary_path, blank_runs=False)
    vocabulary.trie, vocabulary.unknown_score
    vocabulary = spark.sparkContext.broadcast(vocabulary)
    path = scratch_path(spark, "word-counts")
    _word_counts(docs, held_out, text_col).write.parquet(path)
    counts = spark.read.parquet(path)
    documents = docs.where(~F.coalesce(held_out, F.lit(False))).count()
    seen = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("all"), F.count_if(F.col("n") > 0).alias("distinct"),
                      F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    tokens, distinct = seen["all"] + documents, seen["distinct"] + (documents > 0)
    discount = (seen["once"] + 0.5) / (seen["once"] + 2 * seen["twice"] + 1)
    spelled = max(discount * seen["distinct"], 1.0) / max(seen["all"], 1.0)
    word_share = math.log(max(seen["all"], 1) / max(tokens, 1))
    weights = _fitted_weights(counts.where("n = 1"), vocabulary, rounds)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(vocabulary.value, weights)
        for batch in batches:
            n = batch.column("n").to_numpy()
            spellings = lattice.log_probabilities(batch.column("word").to_pylist()) + math.log(min(spelled, 1.0))
            whole = np.log(np.maximum(n - discount, 1e-300)) - math.log(max(seen["all"], 1))
            both = np.where(n > 0, np.logaddexp(spellings, whole), spellings)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n"), pa.array((both + word_share) / math.log(10))],
                names=["word", "n", "score"])

    path = scratch_path(spark, "word-scores")
    counts.mapInArrow(weighed, "word binary, n long, score double").write.parquet(path)
    return CorpusModel(spark.read.parquet(path), tokens, distinct, documents)


def score_documents(docs: DataFrame, model: CorpusModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` per row, logarithms to base 10.

    ``docs`` must be among the documents the model was fitted with, held out or
    not, so that the word table knows their words. The most frequent words are
    looked up where the text is read; only the others are shuffled, and none of
    those is frequent enough to overload a task.
    """
    head = (model.words.where(F.octet_length("word") <= HEAD_WORD_BYTES)
            .orderBy(F.desc("n"), "word").limit(HEAD_WORDS).select("word", "n", "score"))
    divisor = float(model.train_tokens + model.distinct + 1)
    table = {bytes(r["word"]): (r["n"] > 0, math.log10((r["n"] + 1) / divisor), r["score"]) for r in head.collect()}
    known = docs.sparkSession.sparkContext.broadcast(table)
    end = (model.documents > 0, math.log10((model.documents + 1) / divisor),
           math.log10(max(model.documents, 1) / max(model.train_tokens, 1)))
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                         F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = known.value
        for batch in batches:
            rows, words, times, sums, firsts = [], [], [], [], []
            for i, (row, text) in enumerate(zip(batch.column("row").to_pylist(), batch.column("text"))):
                found = Counter(lower_bytes(text.as_py()).split())
                total, in_training, base, score = 1, int(end[0]), end[1], end[2]
                firsts.append(len(rows))
                # no word holds a space, so this row of the document meets no word
                rows.append(row), words.append(b" %d" % row), times.append(0)
                for word, n in found.items():
                    total += n
                    entry = frequent.get(word)
                    if entry is None:
                        rows.append(row), words.append(word), times.append(n)
                    else:
                        in_training += n * entry[0]
                        base += n * entry[1]
                        score += n * entry[2]
                sums.append((i, total, in_training, base, score))
            at = np.full(len(rows), -1)
            at[firsts] = np.arange(len(firsts))
            at = pa.array(at, mask=at < 0)
            columns = [pa.array(c) for c in zip(*sums)] if sums else [pa.array([], pa.int64())] * 3 + [pa.array([], pa.float64())] * 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(words, pa.binary()), pa.array(times, pa.int64()),
                 batch.column("id").take(at), *(c.take(at) for c in columns[1:])],
                names=["row", "word", "times", "id", "n_tokens", "n_known", "base_score", "score"])

    parts = source.mapInArrow(looked_up, f"row long, word binary, times long, id {kind}, n_tokens long, "
                                         "n_known long, base_score double, score double")
    rest = model.words.select("word", "n", F.col("score").alias("word_score"))
    joined = parts.join(rest, "word", "left")
    times = F.col("times")
    return joined.groupBy("row").agg(
        F.max("id").alias(id_col), F.max("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("n_known", F.when(F.col("n") > 0, times).otherwise(0))).alias("n_known"),
        F.sum(F.coalesce("base_score", times * model.base(F.col("n")))).alias("base_score"),
        F.sum(F.coalesce("score", times * F.col("word_score"))).alias("score")).drop("row")
