"""The prefix trie of conversations, some of which continue the beginning of another one.

Such a conversation is never put together. Sequences of turns have fingerprints that
combine: with ``q`` a fixed odd number, ``(hash a, length a) * (hash b, length b)`` is
``(hash a * q**(length b) + hash b, length a + length b)`` modulo 2**64. So the
fingerprints of all prefixes follow from those of the other conversation's head and
of the own turns, each computed once.

Prefixes of equal depth and fingerprint share a node. Each prefix also stores a
reference to its last turn, which only equal turns have in common, and to the prefix
before it. Where these differ within a node, two texts met by chance, and the trie is
built again with other numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketeer.llm.turns import conversations, in_order
from basketeer.session import checkpointed

WORD = (1 << 64) - 1
BATCH = 2000
IDS_A_ROW = 4096
NODE = ["depth", "hash_a", "hash_b"]
TURNS = "array<struct<hash_a: long, hash_b: long, turn: binary, size: long>>"
PREFIXES = """conv_id long, depth int, hash_a long, hash_b long, above_a long, above_b long, turn binary,
              size long, ends boolean"""


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _multipliers(attempt: int) -> tuple[int, int]:
    """Two odd numbers for each attempt."""
    digest = hashlib.sha256(b"prefix trie %d" % attempt).digest()
    return int.from_bytes(digest[:8], "little") | 1, int.from_bytes(digest[8:16], "little") | 1


def _record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*part), schema)],
                                         schema=schema)


def _fingerprints(batches: Iterator[pa.RecordBatch], attempt: int) -> Iterator[pa.RecordBatch]:
    """One row per conversation: the fingerprint of each prefix of its own turns."""
    q, r = _multipliers(attempt)
    turn = pa.struct([("hash_a", pa.int64()), ("hash_b", pa.int64()), ("turn", pa.binary()), ("size", pa.int64())])

    def rows():
        for conv_id, turns in conversations(batches):
            a, b, out = 0, 0, []
            for _, digest, size in turns:
                a = (a * q + int.from_bytes(digest[:8], "little")) & WORD
                b = (b * r + int.from_bytes(digest[8:16], "little")) & WORD
                out.append({"hash_a": _signed(a), "hash_b": _signed(b), "turn": digest, "size": size})
            yield conv_id, out

    return _record_batches(rows(), pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(turn))]))


def _prefixes(batches: Iterator[pa.RecordBatch], attempt: int) -> Iterator[pa.RecordBatch]:
    """One row per prefix of each conversation, the empty one included."""
    multipliers = _multipliers(attempt)
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), *[(c, pa.int64()) for c in (
        "hash_a", "hash_b", "above_a", "above_b")], ("turn", pa.binary()), ("size", pa.int64()), ("ends", pa.bool_())])

    def spliced(head: list[dict], own: list[dict], skipped: int) -> Iterator[tuple[int, int, bytes, int]]:
        """The prefixes of ``head`` followed by ``own`` without its first ``skipped`` turns."""
        yield from (tuple(turn.values()) for turn in head)
        shift = [(head[-1][name] if head else 0) - (own[skipped - 1][name] if 0 < skipped <= len(own) else 0)
                 for name in ("hash_a", "hash_b")]
        for turn in own[skipped:]:
            shift = [s * q & WORD for s, q in zip(shift, multipliers)]
            yield (_signed((turn["hash_a"] + shift[0]) & WORD), _signed((turn["hash_b"] + shift[1]) & WORD),
                   turn["turn"], turn["size"])

    def rows():
        for batch in batches:
            for row in batch.to_pylist():
                found = list(spliced(row["head"] or [], row["turns"], row["skipped"]))
                above = (0, 0)
                yield row["conv_id"], 0, *above, *above, b"", 0, not found
                for depth, (a, b, turn, size) in enumerate(found, 1):
                    yield row["conv_id"], depth, a, b, *above, turn, size, depth == len(found)
                    above = a, b

    return _record_batches(rows(), schema)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the ids of each node, which arrive in order and in pieces."""
    rows = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
    schema = pa.schema([("depth", pa.int32()), ("hash_a", pa.int64()), ("hash_b", pa.int64()), ("ends_sha256", pa.string())])

    def digests():
        for node, pieces in groupby(rows, key=itemgetter(0, 1, 2)):
            digest = hashlib.sha256()
            for k, piece in enumerate(pieces):
                digest.update(("," if k else "").encode() + piece[4].encode())
            yield *node, digest.hexdigest()

    return _record_batches(digests(), schema)


def _fork_prefixes(turns: DataFrame, forks: DataFrame | None, attempt: int) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.unhex(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("size"))
    own = in_order(digests, "turn", "digest").mapInArrow(
        partial(_fingerprints, attempt=attempt), f"conv_id long, turns {TURNS}")
    if forks is None:
        joined = own.select("*", F.lit(0).alias("skipped"), F.lit(None).cast(TURNS).alias("head"))
    else:
        own = checkpointed(own)
        heads = forks.where("head_turns > 0").select("conv_id", "base_id", "head_turns") \
            .join(own.select(F.col("conv_id").alias("base_id"), F.col("turns").alias("head")), "base_id", "left") \
            .select("conv_id", F.col("head_turns").alias("skipped"), F.expr("slice(head, 1, head_turns)").alias("head"))
        joined = own.join(heads, "conv_id", "left") \
            .select("conv_id", "turns", F.coalesce("skipped", F.lit(0)).alias("skipped"), "head")
    return checkpointed(joined.mapInArrow(partial(_prefixes, attempt=attempt), PREFIXES))


def _nodes(prefixes: DataFrame) -> DataFrame:
    above = F.struct("above_a", "above_b")
    return checkpointed(prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"),
        F.min("above_a").alias("above_a"), F.min("above_b").alias("above_b"),
        ((F.min("turn") == F.max("turn")) & (F.min(above) == F.max(above))).alias("verified")))


def prefix_trie(turns: DataFrame, forks: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix trie of all conversations in ``turns`` (conv_id, turn, role, text).

    ``forks`` (conv_id, base_id, head_turns), one row per conversation at most, makes ``conv_id`` start
    with the first ``head_turns`` turns of ``base_id`` (all if it has fewer, none if it is absent) in place
    of as many of its own. Turns are taken in the order of ``turn``, nulls first, then of a hash of their
    content. A null role or text is empty.

    A node is a distinct sequence of ``depth`` turns that some conversation starts with; ``conv_id`` is the
    smallest such conversation and ``n_convs`` counts them. ``parent_conv_id`` belongs to the node above
    (null at the root), ``n_children`` counts the nodes below, ``n_leaves`` those of the subtree without
    children. ``saved_tokens`` sums over the subtree what storing each node's last text once would save, in
    bytes. ``ends_sha256`` covers the ids of the conversations that end here, ascending and joined by
    commas. An empty table gives no rows; rows without ``conv_id`` and other columns are ignored.
    """
    attempt = 0
    prefixes = _fork_prefixes(turns, forks, attempt)
    nodes = _nodes(prefixes)
    while not nodes.where("NOT verified").isEmpty():
        attempt += 1
        prefixes = _fork_prefixes(turns, forks, attempt)
        nodes = _nodes(prefixes)

    above = [(F.col("depth") - 1).alias("depth"), F.col("above_a").alias("hash_a"), F.col("above_b").alias("hash_b")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("hash_a").alias("above_a"),
                           F.col("hash_b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    family = checkpointed(
        nodes.join(children, NODE, "left").join(parents, ["depth", "above_a", "above_b"], "left")
        .select(*NODE, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
        .withColumn("leaf", (F.col("n_children") == 0).cast("long")))

    # A conversation is the smallest of its nodes from some depth on. What these nodes hold counts for
    # each of them by what lies below, and in full for every node above.
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    sums = {"saved_tokens": "saved", "n_leaves": "leaf"}
    own = family.select("*", *[F.sum(c).over(upwards).alias(name) for name, c in sums.items()])
    totals = family.groupBy("conv_id").agg(F.min("depth").alias("top"), *[F.sum(c).alias(c) for c in sums.values()])
    lower = prefixes.select("conv_id", *NODE).join(totals, "conv_id").where("depth < top") \
        .groupBy(*NODE).agg(*[F.sum(c).alias(f"lower_{c}") for c in sums.values()])

    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    ends = prefixes.where("ends").groupBy(*NODE, F.expr(f"(conv_id - pmod(conv_id, {IDS_A_ROW}))").alias("part")) \
        .agg(F.array_join(ids, ",").alias("ids")) \
        .repartition(*NODE).sortWithinPartitions(*NODE, "part") \
        .mapInArrow(_ends, "depth int, hash_a long, hash_b long, ends_sha256 string")
    return own.join(lower, NODE, "left").join(ends, NODE, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        *[(F.col(name) + F.coalesce(f"lower_{c}", F.lit(0))).alias(name) for name, c in reversed(sums.items())],
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
