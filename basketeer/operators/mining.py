"""Exact frequent itemset mining as Spark jobs.

1. Count single items with a partial aggregate and keep the frequent ones.
2. Drop infrequent items from every basket and order the rest, rarest first.
3. Deal the baskets to *blocks* of bounded size, and find the itemsets of each
   block in one task (see :mod:`basketeer.operators.bitmaps`). There are two ways:

   - Where the threshold is a fair share of the baskets, each block holds some of
     the baskets and is mined at its share of the threshold (Savasere, Omiecinski
     and Navathe, 1995). Itemsets that might reach the threshold are then counted
     in the blocks that have not reported them.
   - Where it is lower, such shares would let chance sets through. Each block then
     holds what the baskets with a certain prefix have after it (Li et al., 2008),
     and its counts are final. Only more frequent items come after an item, so a
     hot item has little after it. A prefix in too many baskets for one block
     is extended by one more item, by an explode and a grouped count.

No basket, group or candidate list ever passes whole through the driver or a single task,
and each basket is sent once per item at most, not once per itemset that it holds.

All operators accept grouping columns ``by``: each group (a chunk, a store, a
month, a time window) is mined on its own baskets at its own threshold, in the
same jobs as every other group.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketeer.functions.sets import item_set
from basketeer.functions.thresholds import count_threshold, scaled_group_threshold
from basketeer.operators.bitmaps import block_itemsets, count_in_block
from basketeer.session import checkpointed

# A side with at most this many rows is broadcast to the other side's tasks;
# larger sides go through a shuffle join. The count is measured, never guessed.
BROADCAST_ROWS = 200_000
# Baskets that one task mines at a time.
BLOCK_BASKETS = 50_000
# A threshold of at least one basket in so many is shared out to blocks of baskets.
SHARED_OUT = 500


def semi_join(big: DataFrame, small: DataFrame, on, n_small: int | None,
              how: str = "left_semi") -> DataFrame:
    """Join with ``small`` as a broadcast only if its measured size allows it."""
    if n_small is not None and n_small <= BROADCAST_ROWS:
        small = F.broadcast(small)
    return big.join(small, on=list(on), how=how)


class _Keys:
    """Grouping columns and where each group's threshold and size come from."""

    def __init__(self, by, min_count: int | None = None, n: int | None = None):
        self.by = list(by)
        if min_count is not None:
            self.carry = []
            self.min = F.lit(min_count)
            self.n = F.lit(n)
        else:
            self.carry = ["_min", "_n"]
            self.min = F.col("_min")
            self.n = F.col("_n")

    @property
    def all(self):
        return self.by + self.carry


def extend(frontier: DataFrame, cols) -> DataFrame:
    """Every one-item extension of each ``(itemset, tail)`` row, with its shorter tail.

    ``cols`` are carried along unchanged.
    """
    return (frontier
            .select(*cols, "itemset", "tail", F.posexplode("tail").alias("_p", "_x"))
            .select(*cols,
                    F.concat("itemset", F.array("_x")).alias("itemset"),
                    F.slice("tail", F.col("_p") + 2, F.size("tail") - F.col("_p") - 1)
                    .alias("tail")))


def _finish(levels, keys: _Keys) -> DataFrame:
    out = None
    for level in levels:
        df = level.select(*keys.by, "itemset", "freq", (F.col("freq") / keys.n).alias("support"))
        out = df if out is None else out.unionByName(df)
    return out


def _item_codes(f1: DataFrame) -> DataFrame:
    """``(_item, _code)``: dense codes for the frequent items, in item order.

    Codes follow the items' sort order, so a sorted array of codes decodes to
    a sorted array of items. Numbering uses ``zipWithIndex`` over the sorted
    distinct items, which runs as ordinary distributed tasks.
    """
    items = f1.select("_item").distinct().orderBy("_item")
    spark = f1.sparkSession
    coded = items.rdd.map(lambda r: r[0]).zipWithIndex()
    schema = T.StructType([T.StructField("_item", items.schema["_item"].dataType),
                           T.StructField("_code", T.LongType())])
    return checkpointed(spark.createDataFrame(coded, schema))


def _decode(level: DataFrame, keys: _Keys, codes: DataFrame, n_codes: int) -> DataFrame:
    """Replace the code array ``itemset`` of each row by its items, order kept."""
    exploded = level.select(*keys.all, "freq", F.col("itemset").alias("_codes"),
                            F.posexplode("itemset").alias("_pos", "_code"))
    decoded = semi_join(exploded, codes, ["_code"], n_codes, how="inner")
    items = F.array_sort(F.collect_list(F.struct("_pos", "_item")))
    return (decoded.groupBy(*keys.all, "_codes", "freq").agg(items.alias("_pairs"))
            .select(*keys.all, F.col("_pairs._item").alias("itemset"), "freq"))


def _block_fields(baskets: DataFrame, keys: _Keys) -> list[T.StructField]:
    return [baskets.schema[c] for c in (*keys.all, "_blocks", "_block")] \
        + [T.StructField("itemset", T.ArrayType(baskets.schema["tail"].dataType.elementType)),
           T.StructField("freq", T.LongType())]


def _mine_blocks(blocks: DataFrame, keys: _Keys, max_size: int | None, apart: dict) -> DataFrame:
    """``(*keys, _blocks, _block, itemset, freq)``: itemsets longer than one in ``_least`` baskets of a block."""
    fields = _block_fields(blocks, keys)
    names = [f.name for f in fields[:-2]]

    def mine(key: tuple, rows: pa.Table) -> pa.Table:
        *same, least, prefix = key
        itemsets, freq = block_itemsets(rows["tail"], least.as_py(), prefix.values, max_size, apart)
        return pa.table([*[pa.repeat(value, len(freq)) for value in same], itemsets, pa.array(freq)],
                        names=[*names, "itemset", "freq"])

    return blocks.groupBy(*names, "_least", "itemset").applyInArrow(mine, T.StructType(fields))


def _count_in_blocks(blocks: DataFrame, itemsets: DataFrame, keys: _Keys) -> DataFrame:
    """The count of each of the ``itemsets`` in the block that stands beside it."""
    fields = _block_fields(blocks, keys)
    names = [f.name for f in fields[:-2]]

    def count(baskets: pa.Table, asked: pa.Table) -> pa.Table:
        freq = count_in_block(baskets["tail"], asked["itemset"]) if len(asked) else []
        return asked.select([*names, "itemset"]).append_column("freq", pa.array(freq, pa.int64()))

    return blocks.groupBy(*names).cogroup(itemsets.groupBy(*names)).applyInArrow(count, T.StructType(fields))


def _shared_out(baskets: DataFrame, keys: _Keys, max_size: int | None, apart: dict) -> DataFrame:
    """``(*keys, itemset, freq)`` from blocks of baskets, each mined at its share of the threshold.

    The shares are rounded up, so a set that misses all of them misses the threshold too.
    """
    n_blocks = F.ceil(keys.n / F.lit(BLOCK_BASKETS)).cast("int")
    share = F.ceil(keys.min / F.col("_blocks")).cast("bigint")
    blocks = baskets.withColumn("_blocks", n_blocks) \
        .withColumn("_block", F.pmod("_bid", "_blocks").cast("int")).withColumn("_least", share).drop("_bid")
    found = checkpointed(_mine_blocks(blocks, keys, max_size, apart))
    if found.where(F.col("_blocks") > 1).isEmpty():
        return found.select(*keys.all, "itemset", "freq")
    # codes and items are in basket order in every block, so equal sets are equal arrays once sorted
    found = found.withColumn("itemset", F.array_sort("itemset"))
    silent = F.col("_blocks") - F.size("_seen")
    hopeful = checkpointed(
        found.groupBy(*keys.all, "_blocks", "itemset")
        .agg(F.sum("freq").alias("freq"), F.collect_set("_block").alias("_seen"))
        .where(F.col("freq") + silent * (share - 1) >= keys.min))
    every = F.sequence(F.lit(0), F.col("_blocks") - 1)
    asked = hopeful.select(*keys.all, "_blocks", F.explode(F.array_except(every, "_seen")).alias("_block"), "itemset")
    columns = [*keys.all, "itemset", "freq"]
    return (hopeful.select(*columns).unionByName(_count_in_blocks(blocks, asked, keys).select(*columns))
            .groupBy(*keys.all, "itemset").agg(F.sum("freq").alias("freq"))
            .where(F.col("freq") >= keys.min))


def _without_apart(frontier: DataFrame, apart: DataFrame | None) -> DataFrame:
    """Drop from each tail the items that may not stand with the itemset's last item."""
    if apart is None:
        return frontier
    last = apart.select(F.col("_item").alias("_last"), "_others")
    return frontier.withColumn("_last", F.element_at("itemset", -1)).join(last, "_last", "left") \
        .withColumn("tail", F.when(F.col("_others").isNull(), F.col("tail"))
                    .otherwise(F.array_except("tail", "_others"))).drop("_last", "_others")


def _by_prefix(baskets: DataFrame, keys: _Keys, f1: DataFrame, max_size: int | None, apart: dict,
               apart_rows: DataFrame | None) -> DataFrame:
    """``(*keys, itemset, freq)`` from blocks of what baskets with the same prefix have after it."""
    frontier = _without_apart(extend(baskets, keys.all), apart_rows)
    prefixes, size, found, blocks = f1, 1, [], None
    while True:
        large = prefixes.where(F.col("freq") > BLOCK_BASKETS).select(*keys.by, "itemset")
        n_large = large.count()
        on = [*keys.by, "itemset"]
        rows = frontier.where(F.size("tail") > 0)
        small = semi_join(rows, large, on, n_large, how="left_anti") if n_large else rows
        blocks = small if blocks is None else blocks.unionByName(small)
        if not n_large:
            break
        size += 1
        longer = extend(semi_join(rows, large, on, n_large), keys.all)
        prefixes = checkpointed(longer.groupBy(*keys.all, "itemset").agg(F.count(F.lit(1)).alias("freq"))
                                .where(F.col("freq") >= keys.min))
        found.append(prefixes)
        if size == max_size:
            break
        frontier = checkpointed(_without_apart(
            semi_join(longer.where(F.size("tail") > 0), prefixes.select(*on), on, prefixes.count()), apart_rows))
    blocks = blocks.withColumns({"_blocks": F.lit(1), "_block": F.lit(0), "_least": F.lit(keys.min).cast("bigint")})
    result = checkpointed(_mine_blocks(blocks, keys, max_size, apart)).select(*keys.all, "itemset", "freq")
    for level in found:
        result = result.unionByName(level)
    return result


def mine_itemsets(baskets: DataFrame, keys: _Keys, max_size: int | None = None,
                  exclude_pairs: DataFrame | None = None) -> DataFrame:
    """Frequent itemsets of baskets ``(*keys, items, _bid)`` from :func:`prepare_baskets`.

    ``exclude_pairs`` (columns ``itemset``, two sorted items) lists pairs that
    may not occur together in a result, such as an item and its ancestor. Those
    of frequent items are sent to every task, as in a broadcast join.
    Items that are not integers are mined as dense integer codes after the
    first level, which keeps the wide intermediate rows short.
    """
    item_type = baskets.schema["items"].dataType
    exploded = baskets.select(*keys.all, "_bid", F.explode("items").alias("_item"))
    f1 = checkpointed(exploded.groupBy(*keys.all, "_item")
                      .agg(F.count(F.lit(1)).alias("freq"))
                      .where(F.col("freq") >= keys.min))
    n1 = f1.count()
    singles = f1.select(*keys.all, F.array("_item").alias("itemset"), "freq")
    if n1 == 0 or max_size == 1:
        return _finish([singles], keys)

    encode = not isinstance(item_type.elementType, T.IntegralType)
    codes, n_codes, known = None, 0, f1
    if encode:
        codes = _item_codes(f1)
        n_codes = codes.count()
        known = checkpointed(semi_join(f1, codes, ["_item"], n_codes, how="inner"))
    code = F.col("_code" if encode else "_item")
    apart, apart_rows = {}, None
    if exclude_pairs is not None:
        coded = known.select("_item", code.alias("_c")).distinct()
        pairs = exclude_pairs.select(F.col("itemset")[0].alias("_a"), F.col("itemset")[1].alias("_b")) \
            .join(coded.toDF("_a", "_ca"), "_a").join(coded.toDF("_b", "_cb"), "_b").select("_ca", "_cb")
        apart_rows = checkpointed(pairs.union(pairs.select("_cb", "_ca")).toDF("_item", "_other")
                                  .groupBy("_item").agg(F.collect_set("_other").alias("_others")))
        apart = {row["_item"]: row["_others"] for row in apart_rows.collect()}
    rank = known.select(*keys.by, "_item", F.struct("freq", code.alias("item")).alias("_ranked"))
    pruned = checkpointed(
        semi_join(exploded, rank, [*keys.by, "_item"], n1, how="inner").groupBy(*keys.all, "_bid")
        .agg(F.array_sort(F.collect_list("_ranked")).alias("_ranked"))
        .where(F.size("_ranked") >= 2)
        .select(*keys.all, "_bid", F.col("_ranked.item").alias("tail")))
    pruned = pruned.withColumn("itemset", F.array().cast(pruned.schema["tail"].dataType))

    fair = keys.min * F.lit(SHARED_OUT) >= keys.n
    kinds = {row[0] for row in f1.select(fair).distinct().collect()}
    longer = []
    if True in kinds:
        longer.append(_shared_out(pruned.where(fair), keys, max_size, apart))
    if False in kinds:
        first = known.where(~fair).select(*keys.by, F.array(code).alias("itemset"), "freq")
        longer.append(_by_prefix(pruned.where(~fair), keys, first, max_size, apart, apart_rows))
    merged = longer[0] if len(longer) == 1 else longer[0].unionByName(longer[1])
    merged = checkpointed(merged.withColumn("itemset", F.array_sort("itemset")))
    return _finish([singles, _decode(merged, keys, codes, n_codes) if encode else merged], keys)


def empty_itemsets(spark, item_type, by_fields=()) -> DataFrame:
    fields = list(by_fields) + [T.StructField("itemset", T.ArrayType(item_type)),
                                T.StructField("freq", T.LongType()),
                                T.StructField("support", T.DoubleType())]
    return spark.createDataFrame([], T.StructType(fields))


def prepare_baskets(baskets: DataFrame, by=(), items: str = "items") -> DataFrame:
    """Canonical baskets ``(*by, items, _bid)``, checkpointed because several steps read them.

    ``_bid`` numbers the baskets; it is assigned before the checkpoint, so a
    recomputed task can never renumber them.
    """
    clean = (baskets.select(*by, item_set(items).alias("items"))
             .where(F.col("items").isNotNull() & (F.size("items") > 0))
             .withColumn("_bid", F.monotonically_increasing_id()))
    return checkpointed(clean)


def frequent_itemsets(baskets: DataFrame, min_support=None, min_count=None,
                      max_size: int | None = None, method: str = "apriori",
                      n_chunks: int | None = None, items: str = "items",
                      exclude_pairs: DataFrame | None = None) -> DataFrame:
    """Every itemset in at least ``min_count`` baskets: ``itemset, freq, support``.

    Give exactly one of ``min_count`` (a basket count) and ``min_support`` (a
    fraction of the ``N`` baskets, resolved to ``ceil(min_support * N)``); the
    threshold is inclusive. ``method`` is ``"apriori"`` (blocks of
    baskets or of prefixes, the default), ``"son"`` (two passes over hashed chunks, see
    :mod:`basketeer.operators.son`) or ``"fpgrowth"`` (Spark ML's parallel
    FP-growth). All three return the same rows. ``n_chunks`` is for ``"son"``;
    left out, it is four, or fewer where that keeps each chunk's share of the
    threshold at two baskets. At a threshold of one basket every subset of every
    basket is frequent; ``max_size`` bounds that. ``exclude_pairs`` names pairs of
    items that no itemset may hold, for ``"apriori"`` only.
    """
    if exclude_pairs is not None and method != "apriori":
        raise ValueError("exclude_pairs needs the method 'apriori'")
    if max_size is not None and max_size < 1:
        raise ValueError("max_size must be at least 1")
    prepared = prepare_baskets(baskets, items=items)
    n = prepared.count()
    spark = baskets.sparkSession
    item_type = prepared.schema["items"].dataType.elementType
    if n == 0:
        return empty_itemsets(spark, item_type)
    threshold = count_threshold(n, min_support=min_support, min_count=min_count)
    if threshold > n:
        return empty_itemsets(spark, item_type)
    if method == "apriori":
        return mine_itemsets(prepared, _Keys((), threshold, n), max_size, exclude_pairs)
    if method == "son":
        from basketeer.operators.son import son_itemsets
        chunks = n_chunks if n_chunks is not None else max(1, min(4, threshold // 2))
        return son_itemsets(prepared, threshold, n, n_chunks=chunks, max_size=max_size)
    if method == "fpgrowth":
        return _fpgrowth(prepared, threshold, n, max_size)
    raise ValueError(f"unknown method {method!r}")


def _fpgrowth(prepared: DataFrame, threshold: int, n: int, max_size) -> DataFrame:
    from pyspark.ml.fpm import FPGrowth

    # FP-growth rounds its fractional threshold up in floating point; asking
    # for half a basket less keeps every itemset at exactly ``threshold``.
    model = FPGrowth(itemsCol="items", minSupport=(threshold - 0.5) / n,
                     minConfidence=1.0).fit(prepared)
    out = model.freqItemsets.select(F.array_sort("items").alias("itemset"), "freq") \
        .where(F.col("freq") >= threshold)
    if max_size is not None:
        out = out.where(F.size("itemset") <= max_size)
    return out.select("itemset", "freq", (F.col("freq") / F.lit(n)).alias("support"))


def group_sizes(baskets: DataFrame, by) -> DataFrame:
    """Baskets per group: ``(*by, n_baskets)``."""
    return baskets.groupBy(*by).agg(F.count(F.lit(1)).alias("n_baskets"))


def grouped_frequent_itemsets(baskets: DataFrame, by, min_support=None, min_count=None,
                              floor: int | None = None, thresholds: DataFrame | None = None,
                              max_size: int | None = None, items: str = "items",
                              exclude_pairs: DataFrame | None = None) -> DataFrame:
    """Frequent itemsets of each group of baskets, at the group's own threshold.

    The threshold of a group with ``n`` baskets is ``min_count``, or
    ``ceil(min_support * n)``, raised to ``floor`` when given. Alternatively
    ``thresholds`` supplies ``(*by, min_count)`` per group. Output columns are
    ``*by, itemset, freq, support`` with ``support = freq / n``. Groups with a
    null key are an error rather than silently lost.
    """
    by = [by] if isinstance(by, str) else list(by)
    if not by:
        raise ValueError("grouped mining needs at least one grouping column")
    prepared = prepare_baskets(baskets, by=by, items=items)
    # checked in the grouping key itself, so that no plan can leave it out
    checked = [F.when(F.col(c).isNull(), F.raise_error(F.lit("a basket has a null group key")))
               .otherwise(F.col(c)).alias(c) for c in by]
    sizes = prepared.groupBy(*checked).agg(F.count(F.lit(1)).alias("_n"))
    if thresholds is not None:
        sizes = sizes.join(thresholds.select(*by, F.col("min_count").alias("_min")), by, "inner")
    elif min_count is not None:
        value: Column = F.lit(int(min_count)).cast("bigint")
        if floor is not None:
            value = F.greatest(value, F.lit(floor).cast("bigint"))
        sizes = sizes.withColumn("_min", value)
    elif min_support is not None:
        sizes = sizes.withColumn("_min", scaled_group_threshold("_n", min_support, floor))
    else:
        raise ValueError("give min_support, min_count or thresholds")
    sizes = checkpointed(sizes.where(F.col("_min") <= F.col("_n")))
    n_groups = sizes.count()
    with_thresholds = semi_join(prepared, sizes, by, n_groups, how="inner")
    keys = _Keys(by)
    spark = baskets.sparkSession
    if n_groups == 0:
        by_fields = [prepared.schema[c] for c in by]
        item_type = prepared.schema["items"].dataType.elementType
        return empty_itemsets(spark, item_type, by_fields)
    return mine_itemsets(with_thresholds, keys, max_size, exclude_pairs)
