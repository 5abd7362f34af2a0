"""Best-fit packing of documents into training sequences of a fixed length.

Sequences are planned on the histogram of lengths, which has at most
``capacity`` entries however many documents there are. The plan starts with the
longest pieces and looks up what fills their gap exactly: one piece, two or
three pieces whose lengths sum to the gap, in an index of such sums. As many
sequences are made at once as the available pieces allow. What fits nothing
exactly is packed best-fit, into the fullest sequence with room.

Pieces then find their place by their rank among the pieces of their length.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketeer.llm.tokenizers import byte_level_encoder
from basketeer.session import checkpointed

RANK_BUCKETS = 1024


class _Complements:
    """Finds up to three available lengths that sum to a gap."""

    def __init__(self, available: np.ndarray):
        self.available = available
        self.index()

    def index(self) -> None:
        """Mark the sums of two available lengths; used-up lengths stay marked until the next call."""
        have = (self.available > 0).astype(np.float64)
        size = len(have)
        spectrum = np.fft.rfft(have, 2 * size)
        self.pairs = np.fft.irfft(spectrum * spectrum, 2 * size)[:size] > 0.5

    def _pair(self, gap: int) -> tuple[int, ...]:
        if gap < 2:
            return ()
        first = np.arange(gap - 1, (gap - 1) // 2, -1)  # the longer of the two
        fits = (self.available[first] > 0) & (self.available[gap - first] > 0)
        if gap % 2 == 0:
            fits[-1] &= self.available[gap // 2] > 1
        at = int(fits.argmax())
        return (int(first[at]), gap - int(first[at])) if fits[at] else ()

    def fill(self, gap: int) -> tuple[int, ...]:
        if self.available[gap] > 0:
            return (gap,)
        if pair := self._pair(gap):
            return pair
        for attempt in range(2):
            longest = np.arange(gap - 2, 0, -1)
            longest = longest[(self.available[longest] > 0) & self.pairs[gap - longest]]
            for a in longest.tolist():
                self.available[a] -= 1
                rest = self._pair(gap - a)
                self.available[a] += 1
                if rest:
                    return (a, *rest)
            if not attempt and len(longest):
                self.index()
            else:
                break
        return ()


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths in a sequence, number of such sequences)`` that use up all the counts."""
    available = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        available[length] = n
    plan: list[tuple[dict[int, int], int]] = []
    if available[capacity]:
        plan.append(({capacity: 1}, int(available[capacity])))
        available[capacity] = 0
    exact, residual = _Complements(available), np.zeros_like(available)
    for length in range(capacity - 1, 0, -1):
        while available[length]:
            available[length] -= 1
            others = exact.fill(capacity - length)
            available[length] += 1
            if not others:
                residual[length], available[length] = available[length], 0
                break
            used: dict[int, int] = defaultdict(int)
            for x in (length, *others):
                used[x] += 1
            times = min(int(available[x]) // n for x, n in used.items())
            for x, n in used.items():
                available[x] -= n * times
            plan.append((dict(used), times))
    # best fit, longest first; open sequences are kept in groups of the same content
    groups: dict[int, list[tuple[dict[int, int], int]]] = defaultdict(list)
    gaps: list[int] = []

    def put(content: dict[int, int], times: int) -> None:
        gap = capacity - sum(x * n for x, n in content.items())
        if gap == 0:
            plan.append((content, times))
            return
        if not groups[gap]:
            bisect.insort(gaps, gap)
        groups[gap].append((content, times))

    for length in np.flatnonzero(residual)[::-1].tolist():
        left = int(residual[length])
        while left:
            at = bisect.bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                content, times = groups[gap].pop()
                if not groups[gap]:
                    gaps.pop(at)
            else:
                gap, content, times = capacity, {}, left
            each = min(gap // length, left)
            filled = min(times, left // each)
            put({**content, length: content.get(length, 0) + each}, filled)
            if times > filled and content:
                put(content, times - filled)
            left -= filled * each
    plan += [group for gap in gaps for group in groups[gap]]
    return [(tuple(x for x, n in sorted(c.items(), reverse=True) for _ in range(n)), t) for c, t in plan]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For runs of ranks within each length: the first sequence, the offset and the pieces per sequence."""
    next_rank: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in dict.fromkeys(lengths):
            each = lengths.count(length)
            rows.append((length, next_rank[length], sequence, offset, each))
            next_rank[length] += each * times
            offset += each * length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "sequence", "offset", "each"), table.T))


def pack_pieces(pieces: DataFrame, capacity: int, length_col: str = "length",
                order_by: tuple[str, ...] = ()) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as the plan finds.

    Lengths must be 1 to ``capacity``. ``order_by`` names columns that tell
    pieces of one length apart; pieces that are equal in them all must be equal
    rows. A column of the input called ``sequence_id`` or ``offset`` is replaced.
    """
    inner = pieces.select(F.struct("*").alias("piece"), F.col(length_col).cast("long").alias("length"),
                          F.pmod(F.xxhash64(*(order_by or pieces.columns)), F.lit(RANK_BUCKETS)).alias("bucket"))
    inner = checkpointed(inner)
    sizes = checkpointed(inner.groupBy("length", "bucket").count())
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    if any(not 1 <= x <= capacity for x in counts):
        raise ValueError(f"lengths must be 1 to {capacity}")
    places = _places(plan_sequences(counts, capacity))
    runs = (places["length"] << 42) + places["rank"]

    before = sizes.withColumn("before", F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)))
    before = before.select("length", "bucket", F.coalesce("before", F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy(
        *[F.col(f"piece.{c}") for c in (order_by or pieces.columns)])) - 1
    ranked = (inner.withColumn("within", within).join(before, ["length", "bucket"])
              .withColumn("rank", F.col("before") + F.col("within")))

    @F.pandas_udf("sequence long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        at = np.searchsorted(runs, (length << 42) + rank, side="right") - 1
        nth = rank - places["rank"][at]
        return pd.DataFrame({"sequence": places["sequence"][at] + nth // places["each"][at],
                             "offset": places["offset"][at] + nth % places["each"][at] * length})

    kept = [F.col(f"piece.{c}").alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")]
    return (ranked.withColumn("place", place("length", "rank"))
            .select(*kept, F.col("place.sequence").alias("sequence_id"), F.col("place.offset").alias("offset")))


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as token pieces of at most ``capacity``: ``piece, start, length, ids``.

    A null text is empty and consists of the end token alone. Only documents
    longer than ``capacity`` are cut, so that all pieces but the first are full.
    ``ids`` holds the piece's tokens as unsigned 32-bit little-endian integers.
    """
    encode = byte_level_encoder(docs.sparkSession, vocabulary)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, piece, start, length, ids = [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                tokens = np.array([*encode(text.as_py() or ""), end_id], dtype="<u4")
                first = len(tokens) % capacity or capacity
                bounds = [0, *range(first, len(tokens) + 1, capacity)]
                for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append(i), piece.append(k), start.append(a), length.append(b - a)
                    ids.append(tokens[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                names=["id", "piece", "start", "length", "ids"])

    return source.mapInArrow(cut, schema).withColumnRenamed("id", id_col)
