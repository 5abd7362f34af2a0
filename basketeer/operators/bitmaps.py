"""Itemsets within one block of baskets, counted on bitmaps.

Every item has a bitmap with one bit per basket. The baskets that hold an itemset are the
bits that its items' bitmaps have in common (Eclat; Zaki, 2000), so an itemset is counted by
an *and* with its prefix's bitmap. A block is small enough for one task; dealing the baskets
to blocks and summing the blocks' counts is left to Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Itemsets whose bitmaps are held at once when given itemsets are counted.
COUNTED_AT_ONCE = 2_000


def item_bitmaps(baskets: pa.ChunkedArray, least: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The items in at least ``least`` of the baskets, rarest first, with their counts and bitmaps."""
    lists = baskets.combine_chunks()
    items = lists.flatten().dictionary_encode()
    codes = items.indices.to_numpy()
    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    freq = np.bincount(codes, minlength=len(items.dictionary))
    order = np.argsort(freq, kind="stable")
    order = order[freq[order] >= least]
    place = np.full(len(freq), -1)
    place[order] = np.arange(len(order))
    kept = place[codes] >= 0
    codes, row, words = place[codes][kept], row[kept], -(-len(lists) // 64)
    bits = np.zeros(len(order) * words, np.uint64)
    np.add.at(bits, codes * words + row // 64, np.uint64(1) << (row % 64).astype(np.uint64))
    return items.dictionary.take(pa.array(order)), freq[order], bits.reshape(len(order), words)


def _grow(prefix: tuple, items: np.ndarray, freq: np.ndarray, bits: np.ndarray, least: int,
          max_size: int | None, apart: dict[int, np.ndarray]) -> Iterator[tuple]:
    """``(prefix, items, freq)``: the frequent itemsets that one of ``items`` makes with ``prefix``, depth first."""
    if prefix:
        yield prefix, items, freq
    if max_size is not None and len(prefix) + 2 > max_size:
        return
    for i in range(len(items) - 1):
        both = bits[i + 1:] & bits[i]
        n = np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        kept = n >= least
        if items[i] in apart:
            kept &= ~np.isin(items[i + 1:], apart[items[i]])
        if kept.any():
            yield from _grow((*prefix, items[i]), items[i + 1:][kept], n[kept], both[kept], least, max_size, apart)


def block_itemsets(baskets: pa.ChunkedArray, least: int, prefix: pa.Array, max_size: int | None = None,
                   apart: dict | None = None) -> tuple[pa.Array, np.ndarray]:
    """Itemsets of two or more items in at least ``least`` of the baskets, and their counts.

    All baskets hold ``prefix``, which is put in front of every itemset. ``apart`` has, per
    item, the items that it may not share an itemset with.
    """
    items, freq, bits = item_bitmaps(baskets, least)
    places = {item: i for i, item in enumerate(items.to_pylist())} if apart else {}
    kept_apart = {i: np.array([places[other] for other in apart[item] if other in places])
                  for item, i in places.items() if item in apart}
    start = tuple(range(len(items), len(items) + len(prefix)))
    by_size: dict[int, list] = {}
    for found in _grow(start, np.arange(len(items)), freq, bits, least, max_size, kept_apart):
        by_size.setdefault(len(found[0]) + 1, []).append(found)
    codes, counts, sizes = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
    for size, found in by_size.items():
        heads, lasts, n = zip(*found)
        repeated = np.repeat(np.array(heads), [len(x) for x in lasts], axis=0)
        codes.append(np.column_stack([repeated, np.concatenate(lasts)]).ravel())
        counts.append(np.concatenate(n))
        sizes.append(np.full(len(repeated), size))
    values = pa.concat_arrays([items, prefix.cast(items.type)])
    offsets = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
    return pa.ListArray.from_arrays(offsets, values.take(pa.array(np.concatenate(codes)))), np.concatenate(counts)


def count_in_block(baskets: pa.ChunkedArray, itemsets: pa.ChunkedArray) -> np.ndarray:
    """How many of the baskets hold each of the non-empty ``itemsets``."""
    items, _, bits = item_bitmaps(baskets, 1)
    bits = np.vstack([bits, np.zeros((1, bits.shape[1]), np.uint64)])  # the last is for items of no basket
    lists = itemsets.combine_chunks()
    codes = pc.fill_null(pc.index_in(lists.flatten(), value_set=items), len(items)).to_numpy()
    sizes = pc.list_value_length(lists).to_numpy()
    first, counts = np.cumsum(sizes) - sizes, []
    for start in range(0, len(sizes), COUNTED_AT_ONCE):
        at, size = first[start:start + COUNTED_AT_ONCE], sizes[start:start + COUNTED_AT_ONCE]
        common = bits[codes[at]]
        for k in range(1, size.max()):
            longer = size > k
            common[longer] &= bits[codes[at[longer] + k]]
        counts.append(np.bitwise_count(common).sum(axis=1, dtype=np.int64))
    return np.concatenate(counts) if counts else np.empty(0, np.int64)
