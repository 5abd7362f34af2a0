"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random
projection. Vectors close to a split go to both sides (spill), so that a pair
near it stays together, and several trees make it very unlikely that a pair is
parted in all of them. Only vectors that share a leaf are compared.

The splits are fitted on a bounded sample; every vector is dealt to the leaves.
Equal vectors are one entry. Leaves report no pairs but the links that join
their vectors, one less than there are vectors at most. Once the components are
known, links are counted exactly among the members of each, so what one tree
missed is still counted. Leaves and components of more than ``BLOCK`` vectors are
compared in blocks, which are spread over the tasks.

Vectors that are null, zero, hold null or non-finite components, or are not of
the most common length link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketeer.operators.components import connected_components
from basketeer.session import checkpointed

BLOCK = 2048
SAMPLE_IN_NODE = 32


def unit_rows(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix of unit vectors in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = flat.reshape(len(column), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, initial=0, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class ProjectionTree:
    """A direction for every level; thresholds by level and node, as far down as the sample reaches."""

    directions: np.ndarray
    thresholds: list[np.ndarray]
    spill: float

    @staticmethod
    def fit(sample: np.ndarray, depth: int, spill: float, seed: int) -> "ProjectionTree":
        random = np.random.default_rng(seed)
        directions = random.standard_normal((depth, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        node, width, thresholds = np.zeros(len(sample), dtype=np.int64), 1, []
        for direction in directions:
            projected = sample @ direction
            order = np.lexsort((projected, node))
            at = np.searchsorted(node[order], np.arange(width + 1))
            middle = np.minimum((at[:-1] + at[1:]) // 2, len(sample) - 1)
            thresholds.append(projected[order][middle])
            if 2 * width * SAMPLE_IN_NODE <= len(sample):
                node = 2 * node + (projected >= thresholds[-1][node])
                width *= 2
        return ProjectionTree(directions, thresholds, spill)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, leaf)`` for every leaf that a vector belongs to."""
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        for level, (direction, threshold) in enumerate(zip(self.directions, self.thresholds)):
            # below the sample's reach, nodes share the threshold of their ancestor
            above = level - (len(threshold).bit_length() - 1)
            side = (vectors @ direction)[row] - threshold[node >> above]
            left, right = side < self.spill, side >= -self.spill
            row = np.r_[row[left], row[right]]
            node = np.r_[2 * node[left], 2 * node[right] + 1]
        return row, node


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deal the ``group``s of ``members`` into cells of at most two blocks each.

    Every two members of a group meet in exactly one cell as members of its two
    sides, or of its only side.
    """
    large = members.groupBy("group").count().where(F.col("count") > BLOCK) \
        .select("group", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    dealt = members.join(large, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select(F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                        (F.col("own") > F.col("other")).alias("second"), (F.col("own") == F.col("other")).alias("alone"),
                        "id", "vector", "copies").repartition("cell").sortWithinPartitions("cell")


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The cells of a sorted partition one after the other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        cells = batch.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
        for a, b in zip(cuts, cuts[1:]):
            if held and held[-1].column("cell")[0].as_py() != cells[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _sides(cell: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, copies and unit vectors of a cell, and the positions of its two sides."""
    alone = cell.column("alone").to_numpy()
    second = cell.column("second").to_numpy()
    everyone = np.arange(len(cell))
    a, b = (everyone, everyone) if alone.any() else (everyone[~second], everyone[second])
    return (cell.column("id").to_numpy(), cell.column("copies").to_numpy(),
            unit_rows(cell.column("vector").combine_chunks()), a, b)


def _near(vectors: np.ndarray, a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    near = vectors[a] @ vectors[b].T >= cosine
    if a is b:
        np.fill_diagonal(near, False)
    return near


def _spanning_links(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect what ``near`` connects, without cycles: a search from each unseen vector."""
    unseen_a, unseen_b, links = near.any(axis=1), near.any(axis=0), []
    same = a is b
    for start in np.flatnonzero(unseen_a):
        if not unseen_a[start]:
            continue
        unseen_a[start] = False
        if same:
            unseen_b[start] = False
        waiting = [(start, True)]
        while waiting:
            at, from_a = waiting.pop()
            unseen = unseen_b if from_a else unseen_a
            found = np.flatnonzero((near[at] if from_a else near[:, at]) & unseen)
            unseen[found] = False
            if same:
                unseen_a[found] = False
            links += [(a[at], b[x]) if from_a else (b[at], a[x]) for x in found]
            waiting += [(x, same or not from_a) for x in found]
    return links


def link_embeddings(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    cosine: float = 0.95, trees: int = 8, leaf_size: int = 256,
                    sample_rows: int = 20_000) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row; the id column keeps its name.

    ``n_links`` counts the other vectors at ``cosine`` or more, ``component_id`` is the smallest id
    reachable by links, and ``kept`` marks the row that has it. At most ``sample_rows`` vectors, chosen
    by hash, fit the splits.

    Vectors only link with others of their length; each length has a forest of its own. Vectors that are null or
    zero, or hold nulls or numbers that are not finite, link with nothing, nor do rows without an id.
    """
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("vector", lambda x: x != 0)
    sound = F.coalesce(sound & F.col("id").isNotNull(), F.lit(False))
    rows = rows.withColumn("key", F.when(sound, F.col("vector")))
    known = None
    for (size,) in rows.where(F.col("key").isNotNull()).select(F.size("key")).distinct().collect():
        of_size = _links_of_length(rows.where(F.size("key") == size).select("id", F.col("key").alias("vector")),
                                   cosine, trees, leaf_size, sample_rows)
        known = of_size if known is None else known.union(of_size)
    if known is None:
        known = rows.select(F.col("vector").alias("of"), F.lit(0).cast("long").alias("n_links"),
                            F.col("id").alias("component_id")).limit(0)
    out = rows.join(known, F.col("key") == F.col("of"), "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id"),
                      F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"))


def _links_of_length(rows: DataFrame, cosine: float, trees: int, leaf_size: int, sample_rows: int) -> DataFrame:
    """``of, n_links, component_id`` for each distinct vector of ``rows`` (id, vector), all of one length."""
    distinct = checkpointed(rows.groupBy("vector")
                            .agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    total = distinct.count()
    if total:
        sample = distinct.orderBy(F.xxhash64("id")).limit(sample_rows).select("vector").toArrow()
        sample = unit_rows(sample.column(0).combine_chunks())
        depth = max(0, int(np.ceil(np.log2(total / leaf_size))))
        # half of how far a pair at the threshold lies apart on a random line, on average
        spill = 0.5 * np.sqrt((2 - 2 * cosine) / sample.shape[1])
        forest = [ProjectionTree.fit(sample, depth, spill, seed) for seed in range(trees)]
    else:
        forest = []

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = unit_rows(batch.column("vector"))
            for number, tree in enumerate(forest):
                row, leaf = tree.leaves(vectors)
                dealt = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(leaf * len(forest) + number), *dealt.columns],
                                                 names=["group", *dealt.schema.names])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            ids, _, vectors, a, b = _sides(cell)
            links = _spanning_links(_near(vectors, a, b, cosine), a, b)
            x, y = np.array(links, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(ids[x]), pa.array(ids[y])], names=["a", "b"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            ids, copies, vectors, a, b = _sides(cell)
            near = _near(vectors, a, b, cosine)
            links = np.zeros(len(ids), dtype=np.int64)
            links[a] = near @ copies[b]
            if a is not b:
                links[b] = near.T @ copies[a]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], names=["id", "links"])

    vector = distinct.schema["vector"].dataType.simpleString()
    dealt = distinct.select("vector", "id", "copies").mapInArrow(leaves, f"group long, vector {vector}, id long, copies long")
    components = checkpointed(connected_components(_in_blocks(dealt).mapInArrow(linked, "a long, b long")))
    members = distinct.join(components, distinct["id"] == components["node"]) \
        .select(F.col("component").alias("group"), "vector", "id", "copies")
    links = _in_blocks(members).mapInArrow(counted, "id long, links long") \
        .groupBy("id").agg(F.sum("links").alias("links"))
    return distinct.join(links, "id", "left").join(components, F.col("id") == F.col("node"), "left") \
        .select(F.col("vector").alias("of"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
