"""Frequent itemsets of windows that slide over days.

Neighbouring windows share most of their baskets. So itemsets are counted once per day,
and the counts, not the baskets, are added up into every window that covers the day. A
basket is extended as long as some window around its day finds the itemset frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketeer.functions.thresholds import scaled_group_threshold
from basketeer.operators.mining import empty_itemsets, extend, prepare_baskets, semi_join
from basketeer.session import checkpointed


def sliding_itemsets(baskets: DataFrame, days: int, first, last, min_support, floor: int | None = None) -> DataFrame:
    """``window_start, itemset, freq, support`` of the windows ``[d, d + days)`` for ``d`` from ``first`` to ``last``.

    ``baskets`` has ``day`` (a date) and ``items``. Each window has its own threshold, ``ceil(min_support * n)`` of its
    ``n`` baskets and ``floor`` at least.
    """
    prepared = prepare_baskets(baskets.where(F.col("day").isNotNull()), by=["day"])
    window: Column = F.explode(F.sequence(F.date_sub("day", days - 1), F.col("day"))).alias("window_start")
    covered: Column = F.explode(F.sequence(F.col("window_start"), F.date_add("window_start", days - 1))).alias("day")

    def of_windows(daily: DataFrame, *keys: str) -> DataFrame:
        """Daily counts ``n`` added up into windows."""
        return daily.select(window, *keys, "n").where(F.col("window_start").between(F.lit(first), F.lit(last))) \
            .groupBy("window_start", *keys).agg(F.sum("n").alias("freq"))

    sizes = checkpointed(of_windows(prepared.groupBy("day").agg(F.count("*").alias("n")))
                         .select("window_start", F.col("freq").alias("size"))
                         .withColumn("least", scaled_group_threshold("size", min_support, floor)))
    n_windows = sizes.count()

    def frequent(rows: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Frequent itemsets by window, and the days on which they may grow."""
        daily = rows.groupBy("day", "itemset").agg(F.count("*").alias("n"))
        found = checkpointed(semi_join(of_windows(daily, "itemset"), sizes, ["window_start"], n_windows, how="inner")
                             .where("freq >= least").select("window_start", "itemset", "freq", "size"))
        alive = checkpointed(found.select(covered, "itemset").distinct())
        return found, alive, alive.count()

    single = prepared.select("day", "_bid", F.explode("items").alias("item")).withColumn("itemset", F.array("item"))
    level, alive, n_alive = frequent(single)
    if not n_alive:
        return empty_itemsets(baskets.sparkSession, prepared.schema["items"].dataType.elementType,
                              [level.schema["window_start"]])
    levels = level
    kept = semi_join(single, alive, ["day", "itemset"], n_alive).groupBy("day", "_bid") \
        .agg(F.array_sort(F.collect_list("item")).alias("tail")).where(F.size("tail") > 1) \
        .select("day", F.array().cast(prepared.schema["items"].dataType).alias("itemset"), "tail")
    frontier = checkpointed(extend(kept, ["day"]).where(F.size("tail") > 0))
    partners, n_pairs = None, 0
    while True:
        grown = extend(frontier, ["day"])
        level, alive, n_alive = frequent(grown)
        if not n_alive:
            return levels.select("window_start", "itemset", "freq", (F.col("freq") / F.col("size")).alias("support"))
        levels = levels.union(level)
        if partners is None:
            partners, n_pairs = checkpointed(
                alive.groupBy("day", F.col("itemset")[0].alias("last"))
                .agg(F.collect_list(F.col("itemset")[1]).alias("partners"))), n_alive
        longer = semi_join(grown.where(F.size("tail") > 0), alive, ["day", "itemset"], n_alive) \
            .withColumn("last", F.element_at("itemset", -1))
        frontier = checkpointed(
            semi_join(longer, partners, ["day", "last"], n_pairs, how="inner")
            .select("day", "itemset", F.array_intersect("tail", "partners").alias("tail")).where(F.size("tail") > 0))
