"""Unigram subword encoding and decoding.

Of all ways to cut a text into pieces of the vocabulary, the one with the
highest sum of log scores is taken (Viterbi). Characters outside the vocabulary
become byte pieces, so decoding gives back every text exactly. A null text is
empty and has no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketeer.llm.pieces import MARK, MARKER, Vocabulary, arcs, by_length

REMEMBERED = 1 << 19
LONG_RUN = 64 * MARK
# bytes that UTF-8 never uses
CUT, LITERAL = b"\xfe", b"\xff"


class UnigramEncoder:
    """Encodes and decodes texts; remembers the segments of recent ones."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.literal = [vocabulary.bytes_at[b] for b in MARK]
        self.known: dict[bytes, list[int]] = {LITERAL: self.literal}
        # score and ids of the pieces for runs of blanks, by length
        self.runs = {1: (vocabulary.unknown_score, self.literal)} | {
            len(p): (s, [i]) for i, (p, s) in enumerate(zip(vocabulary.pieces, vocabulary.scores.tolist()))
            if s > -np.inf and p and not p.strip(MARKER)}

    def best_paths(self, segments: list[bytes]) -> list[list[int]]:
        """The best pieces of each segment; of equal scores, the path found first from the left."""
        paths, _ = self._searched([b"" if s.startswith(LONG_RUN) else s for s in segments])
        return [self._after_long_run(s) if s.startswith(LONG_RUN) else p for s, p in zip(segments, paths)]

    def _after_long_run(self, segment: bytes) -> list[int]:
        """The best pieces of a segment with many blanks in front, which are searched by their number alone."""
        n = 0
        while segment.startswith(MARK, n * len(MARK)):
            n += 1
        best, taken = [0.0], [0]
        for end in range(1, n + 1):
            score, size = max((best[end - k] + s, k) for k, (s, _) in self.runs.items() if k <= end)
            best.append(score)
            taken.append(size)
        # some piece ends among the last blanks, as none is longer than these
        last = self.vocabulary.trie.longest // len(MARK) + 1
        paths, scores = self._searched([segment[(n - k) * len(MARK):] for k in range(last + 1)])
        k = max(range(last + 1), key=lambda k: best[n - k] + scores[k])
        path, end = [], n - k
        while end:
            path.append(self.runs[taken[end]][1])
            end -= taken[end]
        return [i for ids in reversed(path) for i in ids] + paths[k]

    def _searched(self, segments: list[bytes]) -> tuple[list[list[int]], list[float]]:
        """The best pieces of each segment and their scores."""
        vocabulary, out, total = self.vocabulary, [[]] * len(segments), [0.0] * len(segments)
        scores = np.r_[vocabulary.scores, vocabulary.unknown_score]
        for places, codes in by_length(segments):
            rows, length = codes.shape
            best = np.full((length + 1, rows), -np.inf)
            best[0] = 0
            origin = np.zeros((length + 1, rows), dtype=np.int32)
            taken = np.full((length + 1, rows), -1, dtype=np.int32)
            for start, end, at, piece in arcs(vocabulary, codes):
                score = best[start, at] + scores[piece]
                better = score > best[end, at]
                at = at[better]
                best[end, at], origin[end, at], taken[end, at] = score[better], start, piece[better]
            origins, pieces = origin.T.tolist(), taken.T.tolist()
            for row, place in enumerate(places.tolist()):
                path, end = [], length
                while end:
                    start, piece = origins[row][end], pieces[row][end]
                    if piece < 0:
                        path += [vocabulary.bytes_at[b] for b in reversed(segments[place][start:end])]
                    else:
                        path.append(piece)
                    end = start
                out[place], total[place] = path[::-1], float(best[length, row])
        return out, total

    @staticmethod
    def segments(text: str | None) -> list[bytes]:
        """Cut in front of each run of markers, and around line feeds, which no piece holds.

        A marker that stands in the text itself becomes ``LITERAL``, or it would
        be decoded as a blank.
        """
        if not text:
            return []
        data = text.encode("utf-8", "surrogatepass")
        data = (b" " + data.replace(MARK, LITERAL)).replace(b" ", CUT + MARK).replace(MARK + CUT, MARK)
        data = data.replace(b"\n", CUT + b"\n" + CUT).replace(LITERAL, CUT + LITERAL + CUT)
        return [p for p in data.split(CUT) if p]

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        cut = [self.segments(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {LITERAL: self.literal}
        new = list({s for segments in cut for s in segments if s not in self.known})
        self.known.update(zip(new, self.best_paths(new)))
        known = self.known
        return [[piece for s in segments for piece in known[s]] for segments in cut]

    def decode(self, ids: list[int]) -> str:
        """The text again: markers become blanks, and the one in front goes."""
        surface = self.vocabulary.surface
        return b"".join([surface[i] for i in ids])[1:].decode("utf-8", "surrogatepass")


def encode_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id, ids, n_pieces, decoded_equal`` for every document.

    ``decoded_equal`` tells whether decoding gave back the text.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(_with_trie(Vocabulary.read(vocabulary_path)))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = UnigramEncoder(vocabulary.value)
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                texts = part.column("text").to_pylist()
                ids = encoder.encode(texts)
                equal = [encoder.decode(i) == (t or "") for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(ids, pa.list_(pa.int32())),
                     pa.array([len(i) for i in ids], pa.int64()), pa.array(equal)],
                    names=["id", "ids", "n_pieces", "decoded_equal"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encoded, f"id {kind}, ids array<int>, n_pieces long, decoded_equal boolean") \
        .withColumnRenamed("id", id_col)


def _with_trie(vocabulary: Vocabulary) -> Vocabulary:
    """Build the trie before the vocabulary is sent out, so that tasks need not."""
    vocabulary.trie, vocabulary.surface, vocabulary.unknown_score
    return vocabulary
