"""SimHash near-duplicates: fingerprints that differ in few bits.

Fingerprints within the radius are found with BK-trees, in which a child hangs
from its parent by their Hamming distance, so a search follows only the edges
within the radius. One tree over all fingerprints would grow with the corpus.
Instead the 64 bits are cut into ``radius + 2`` blocks: two fingerprints within
the radius agree in at least two of them. Every pair of blocks deals the
fingerprints into shards by the value of these two blocks, and each shard gets
a tree of its own. No link is missed, whatever the number of documents.

A null or empty text has fingerprint zero and is linked like any other. Rows
with a null id get the component of their fingerprint's smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketeer.operators.components import connected_components
from basketeer.llm.hashing import lower_bytes
from basketeer.session import checkpointed

HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = 4) -> int:
    """64 bits, each set if over half of the hashes of the word shingles have it set."""
    tokens = lower_bytes(text).split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = np.r_[0, ends[:-1]].tolist()
    ends = (ends - 1).tolist()[words - 1:] or [len(line)]
    counts = np.zeros(64, dtype=np.int64)
    for k in range(0, len(ends), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in
                           zip(starts[k:k + HASHES_AT_ONCE], ends[k:k + HASHES_AT_ONCE])], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


def simhash(text: str | Column, words: int = 4) -> Column:
    """The fingerprint as a signed 64-bit column."""
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.fromiter((fingerprint(t, words) for t in texts), dtype=np.uint64, count=len(texts))
            yield pd.Series(found.view(np.int64))
    return fingerprints(text)


class BKTree:
    """Distinct 64-bit values, each child keyed by its Hamming distance to the parent."""

    def __init__(self, radius: int):
        self.radius = radius
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> list[int]:
        """Insert a value; the positions of those already there within the radius."""
        found, radius, here = [], self.radius, len(self.values)
        waiting = [0] if here else []
        while waiting:
            at = waiting.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                found.append(at)
            waiting += [child for edge, child in self.children[at].items()
                        if distance - radius <= edge <= distance + radius]
        at = 0
        while here:
            distance = (self.values[at] ^ value).bit_count()
            following = self.children[at].setdefault(distance, here)
            if following == here:
                break
            at = following
        self.values.append(value)
        self.children.append({})
        return found


def _shard_links(values: np.ndarray, ids: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the shard's fingerprints as its trees do, one per value at most."""
    tree, root, links = BKTree(radius), list(range(len(values))), []

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for i, value in enumerate(values.tolist()):
        for j in tree.add(value):
            a, b = top(i), top(j)
            if a != b:
                root[a] = b
                links.append((ids[i], ids[j]))
    return links


def _block_pairs(radius: int) -> list[int]:
    """A bit mask for every two of the blocks."""
    edges = np.linspace(0, 64, radius + 3).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def near_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` between the ``id``s of distinct ``fingerprint``s that connect all within the radius."""
    masks = [m - (1 << 64) if m >> 63 else m for m in _block_pairs(radius)]
    shard = F.explode(F.array(*[
        F.struct(F.lit(i).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("v"))
        for i, m in enumerate(masks)]))
    dealt = (distinct.select("id", "fingerprint", shard.alias("shard"))
             .select("id", "fingerprint", F.xxhash64("shard.t", "shard.v").alias("shard"))
             .repartition("shard").sortWithinPartitions("shard"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def done(rows: pd.DataFrame) -> pd.DataFrame:
            shards = rows["shard"].to_numpy()
            cuts = np.r_[0, np.flatnonzero(shards[1:] != shards[:-1]) + 1, len(shards)]
            values = rows["fingerprint"].to_numpy().view(np.uint64)
            ids = rows["id"].to_numpy()
            shared = np.flatnonzero(np.diff(cuts) > 1)
            found = [x for k in shared.tolist()
                     for x in _shard_links(values[cuts[k]:cuts[k + 1]], ids[cuts[k]:cuts[k + 1]], radius)]
            return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

        for batch in batches:
            if not len(batch):
                continue
            shards = batch["shard"].to_numpy()
            if held and held[-1]["shard"].iloc[-1] != shards[0]:
                yield done(pd.concat(held))
                held = []
            last = int(np.searchsorted(shards, shards[-1]))
            if last:  # the last shard may go on in the next batch
                yield done(pd.concat([*held, batch.iloc[:last]]))
                held = []
            held.append(batch.iloc[last:])
        if held:
            yield done(pd.concat(held))

    return dealt.mapInPandas(links, "a long, b long")


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id, text_key`` for every row; the id column keeps its name.

    ``fingerprint`` is a signed 64-bit integer; ``text_key``, a hash of the text, tells rows of one id apart. ``component_id`` is the smallest
    id that can be reached through fingerprints at most ``radius`` bits apart.
    Equal fingerprints are joined before any search, so copies cost nothing.
    """
    marked = checkpointed(docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"),
                                      simhash(F.col(text_col), words).alias("fingerprint")))
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min("id").alias("id")))
    linked = connected_components(near_fingerprints(distinct.where("id is not null"), radius))
    groups = (distinct.join(linked, distinct["id"] == linked["node"], "left")
              .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id", "text_key")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The row with the smallest id of each SimHash component, with all columns of ``docs``.

    Of rows that share this id, one stays. Rows with a null id stay only where no row of their fingerprint has one.
    """
    groups = simhash_components(docs.select(id_col, text_col), id_col, text_col, **options)
    kept = groups.groupBy(F.col("component_id").isNull().alias("unnamed"),
                          F.coalesce("component_id", "fingerprint").alias("group")) \
        .agg(F.min(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), "text_key")).alias("kept")) \
        .select(F.col("kept.id").alias("of"), F.col("kept.text_key").alias("with"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"),
                       F.xxhash64(text_col).alias("text_key"))
    return (rows.join(kept, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("with")), "left_semi")
            .dropDuplicates(["id", "text_key"])
            .select(*[F.col(f"row.{c}").alias(c) for c in docs.columns]))
