"""Removes passages that repeat an earlier document, byte by byte, with suffix arrays.

A passage is any string of ``length`` bytes. To find equal ones without bringing all
texts together, each string chooses an anchor: a piece of itself that its content alone
determines. Neighbouring strings mostly share their anchor, so a text falls into runs of
strings with one anchor each. Only runs whose anchor stands in two documents or more are
cut out; equal cuts become one entry. Entries with the same anchor meet in one task, where
a suffix array puts equal strings next to each other and yields the first document of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketeer.llm.hashing import mixed
from basketeer.llm.suffix_array import suffix_order
from basketeer.operators.mining import semi_join
from basketeer.session import checkpointed, discard, stored

PORTION = 1 << 21  # bytes of text handled at once
CROWDED = 10_000  # entries of one anchor that a suffix array takes; more are grouped string by string
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)
KEY = ["rank", "text_hash"]  # documents that share an id but not the text are told apart


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number; ``data`` must be padded by eight."""
    return np.ndarray((len(data) - 8,), dtype="<u8", buffer=data, strides=(1,))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def anchor_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings and anchor hash of each run in texts that lie one after the other.

    ``ends`` gives for each text where it ends. An anchor is four sevenths of ``length`` long. Its place
    follows from the place of the smallest short piece in the string, modulo the places an anchor can take,
    which needs fewer anchors than the smallest long piece would (Groot Koerkamp and Pibiri, 2024).
    """
    size = length * 4 // 7
    places = length - size + 1
    piece = min(4 + (size - 4) % places, 8)
    padded = np.r_[data, np.zeros(size + 16, dtype=np.uint8)]
    eights = _eights(padded)
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),)
    pieces = (eights[:len(data) - piece + 1] << np.uint64(64 - 8 * piece)) * FACTORS[0]
    pieces &= np.uint64(0xFFFFFFFF00000000)
    pieces |= np.arange(len(pieces), dtype=np.uint64)
    lowest = (_window_minimum(pieces, length - piece + 1) & np.uint64(0xFFFFFFFF)).astype(np.int32)
    at = np.arange(n, dtype=np.int32)
    anchor = at + (lowest[:n] - at) % np.int32(places)
    starts_run = np.r_[True, anchor[1:] != anchor[:-1]]
    firsts = np.r_[0, ends[:-1]]
    starts_run[firsts[firsts < n]] = True
    past = np.maximum(ends - length + 1, firsts)  # no string starts here or later in its text
    starts_run[past[past < n]] = True
    start = np.flatnonzero(starts_run)
    count = np.diff(np.r_[start, n])
    text = np.searchsorted(ends, start, side="right")
    whole = start < past[text]
    start, count = start[whole], count[whole]
    hashes = np.zeros(len(start), dtype=np.uint64)
    for k, offset in enumerate([*range(0, size - 8, 8), size - 8]):
        hashes = mixed(hashes ^ eights[anchor[start] + offset] * FACTORS[k % 4])
    return start, count, hashes


def _portions(batches: Iterator[pa.RecordBatch],
              length: int) -> Iterator[tuple[list[tuple], list[int], np.ndarray, np.ndarray]]:
    """Texts in portions: keys, offsets in the text, joined bytes and ends. Long texts come in pieces that overlap."""
    keys, offsets, parts, size = [], [], [], 0
    for batch in batches:
        *key_columns, texts = batch.columns
        for *key, text in zip(*(c.to_pylist() for c in key_columns), texts):
            data = np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)
            for offset in range(0, max(len(data) - length + 1, 1), PORTION):
                part = data[offset:offset + PORTION + length - 1]
                keys.append(tuple(key))
                offsets.append(offset)
                parts.append(part)
                size += len(part)
                if size >= PORTION:
                    yield keys, offsets, np.concatenate(parts), np.cumsum([len(p) for p in parts])
                    keys, offsets, parts, size = [], [], [], 0
    if parts:
        yield keys, offsets, np.concatenate(parts), np.cumsum([len(p) for p in parts])


def _all_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Anchor and ``spot`` of each run: ``start * length + count``, as one number takes less room in a shuffle than two."""
    for keys, offsets, data, ends in _portions(batches, length):
        start, count, hashes = anchor_runs(data, ends, length)
        text = np.searchsorted(ends, start, side="right")
        begins = np.r_[0, ends[:-1]] - np.array(offsets)
        keys = np.array(keys, dtype=np.int64)[text]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(column) for column in keys.T), pa.array(hashes.view(np.int64)),
             pa.array((start - begins[text]) * length + count)],
            names=[*KEY[:keys.shape[1]], "anchor", "spot"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of each run."""
    for batch in batches:
        runs = batch["runs"]
        bounds = runs.offsets.to_numpy()
        values = runs.flatten()
        start, count = np.divmod(values.field("spot").to_numpy(), length)
        strings = []
        for k, text in enumerate(batch["content"]):
            text = text.as_py()
            here = slice(bounds[k] - bounds[0], bounds[k + 1] - bounds[0])
            strings += [text[a:b] for a, b in zip(start[here].tolist(), (start + count + length - 1)[here].tolist())]
        text = pa.array(np.repeat(np.arange(len(batch)), np.diff(bounds)))
        yield pa.RecordBatch.from_arrays(
            [*(batch[c].take(text) for c in KEY), values.field("anchor"), pa.array(start.astype(np.int32)),
             pa.array(strings, pa.binary())], names=[*KEY, "anchor", "start", "string"])


def first_holders(strings: list[bytes], ranks: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Where each string of ``length`` bytes within ``strings`` stands first.

    Gives ``(entry, at, count, first)``: the ``count`` strings of ``strings[entry]`` from byte ``at`` on
    all have ``first`` as the smallest rank of an entry that holds them.
    """
    sizes = np.array([len(s) for s in strings])
    ends = np.cumsum(sizes + 1)
    data = np.frombuffer(b"\0".join(strings) + bytes(9), dtype=np.uint8)
    letters = data[:ends[-1]].astype(np.int16) + 1
    letters[ends - 1] = 0
    entry = np.repeat(np.arange(len(strings)), sizes + 1)
    whole = np.arange(len(letters)) + length < ends[entry]
    order = suffix_order(letters)
    order = order[whole[order]]
    eights, other = _eights(data), np.zeros(len(order), dtype=bool)
    other[:1] = True
    for offset in [*range(0, length - 8, 8), length - 8]:
        part = eights[order + offset]
        other[1:] |= part[1:] != part[:-1]
    groups = np.flatnonzero(other)
    first = np.zeros(len(letters), dtype=np.int64)
    lowest = np.minimum.reduceat(ranks[entry[order]], groups)
    first[order] = np.repeat(lowest, np.diff(np.r_[groups, len(order)]))
    at = np.flatnonzero(whole)
    new = np.r_[True, (first[at[1:]] != first[at[:-1]]) | (entry[at[1:]] != entry[at[:-1]])]
    runs = np.flatnonzero(new)
    at, count = at[runs], np.diff(np.r_[runs, len(at)])
    return entry[at], at - (ends - sizes - 1)[entry[at]], count, first[at]


def _first_in_anchor_groups(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """:func:`first_holders` over entries sorted by anchor, in portions that do not split an anchor.

    An entry that has its anchor to itself has nothing to be compared with.
    """
    def solved(anchors, hashes, strings, ranks):
        anchors, ranks = np.array(anchors), np.array(ranks)
        same = anchors[1:] == anchors[:-1]
        shared = np.r_[False, same] | np.r_[same, False]
        alone, several = np.flatnonzero(~shared), np.flatnonzero(shared)
        counts = np.array([len(strings[k]) - length + 1 for k in alone.tolist()], dtype=np.int64)
        found = [(alone, np.zeros(len(alone), dtype=np.int64), counts, ranks[alone])]
        if len(several):
            entry, *rest = first_holders([strings[k] for k in several.tolist()], ranks[several], length)
            found.append((several[entry], *rest))
        entry, at, count, first = (np.concatenate(column) for column in zip(*found))
        return pa.RecordBatch.from_arrays(
            [pa.array(anchors[entry]), pa.array(np.array(hashes)[entry]),
             pa.array(at.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(first)],
            names=["anchor", "string_hash", "at", "count", "first"])

    held, size = ([], [], [], []), 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if size >= PORTION and row[0] != held[0][-1]:
                yield solved(*held)
                held, size = ([], [], [], []), 0
            for column, value in zip(held, row):
                column.append(value)
            size += len(row[2]) + 1
    if size:
        yield solved(*held)


def _first_of_entries(entries: DataFrame, length: int) -> DataFrame:
    """``anchor, string_hash, at, count, first`` of all entries, which are shuffled once.

    Crowded anchors are few, as each has many entries, so they are sent to the entries.
    """
    crowded = checkpointed(entries.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor"))
    n_crowded = crowded.count()
    columns = ["anchor", "string_hash", "at", "count", "first"]
    first = semi_join(entries, crowded, ["anchor"], n_crowded, how="left_anti") \
        .select("anchor", "string_hash", "string", "rank") \
        .repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(partial(_first_in_anchor_groups, length=length),
                    "anchor long, string_hash long, at int, count int, first long")
    if n_crowded:
        single = semi_join(entries, crowded, ["anchor"], n_crowded) \
            .withColumn("at", F.explode(F.sequence(F.lit(0), F.octet_length("string") - length))) \
            .withColumn("piece", F.substring("string", F.col("at") + 1, F.lit(length)))
        lowest = single.groupBy("piece").agg(F.min("rank").alias("first"))
        first = first.union(single.join(lowest, "piece").withColumn("count", F.lit(1)).select(*columns))
    return first


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its spans, which may overlap."""
    for batch in batches:
        kept, counts = [], []
        for text, spans in zip(batch["content"], batch["spans"]):
            data = np.frombuffer(text.as_py(), dtype=np.uint8)
            if not spans.is_valid:
                kept.append(text.as_py())
                counts.append((len(data), 0, 0))
                continue
            edges = np.bincount(spans.values.field("from").to_numpy(), minlength=len(data) + 1) \
                - np.bincount(spans.values.field("upto").to_numpy(), minlength=len(data) + 1)
            removed = np.cumsum(edges)[:-1] > 0
            kept.append(data[~removed].tobytes())
            counts.append((len(data), int(removed.sum()), int((removed & ~np.r_[False, removed[:-1]]).sum())))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*counts))],
            names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def without_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` (doc_id, text) without each byte that lies in a string of ``length`` bytes, 16 at least,
    that a document with a smaller ``doc_id`` holds too.

    Gives ``doc_id``, ``kept`` (the remaining bytes of the UTF-8 text, joined), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (maximal removed runs), one row per row of ``docs``. Strings are judged on the original
    texts and do not reach across documents. Null texts are empty; rows without ``doc_id`` come after
    all others; rows with the same ``doc_id`` do not remove anything from each other. Other columns are ignored.
    """
    if length < 16:
        raise ValueError("length must be 16 at least")
    content = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("rank"),
                        F.xxhash64(content).alias("text_hash"), content.cast("binary").alias("content"))
    spark, runs = docs.sparkSession, "anchor long, spot long"
    anchors = texts.select("rank", "content").mapInArrow(partial(_all_runs, length=length), f"rank long, {runs}")
    shared = checkpointed(anchors.groupBy("anchor").agg(F.min("rank").alias("low"), F.max("rank").alias("high"))
                          .where("low < high").select("anchor"))
    chosen, chosen_path = stored(
        texts.select(*KEY, "content")
        .mapInArrow(partial(_all_runs, length=length), f"rank long, text_hash long, {runs}")
        .join(shared, "anchor", "left_semi")
        .groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "spot")).alias("runs")), "shared-runs")
    held, held_path = stored(
        texts.join(chosen, KEY).select(*KEY, "content", "runs")
        .mapInArrow(partial(_cut, length=length), "rank long, text_hash long, anchor long, start int, string binary")
        .withColumn("string_hash", F.xxhash64("string")), "shared-strings")
    discard(spark, chosen_path)

    entries, entries_path = stored(held.groupBy("anchor", "string", "string_hash").agg(F.min("rank").alias("rank")), "entries")
    places, places_path = stored(held.drop("string"), "shared-places")
    discard(spark, held_path)
    first, first_path = stored(_first_of_entries(entries, length), "first-holders")
    discard(spark, entries_path)

    begin = F.col("start") + F.col("at")
    spans = checkpointed(
        places.join(first, ["anchor", "string_hash"]).where("first < rank")
        .select(*KEY, F.struct(begin.alias("from"), (begin + F.col("count") + length - 1).alias("upto")).alias("span"))
        .groupBy(*KEY).agg(F.collect_list("span").alias("spans")))
    discard(spark, places_path, first_path)
    return texts.join(spans, KEY, "left").select("doc_id", "content", "spans").mapInArrow(
        _without_spans, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
