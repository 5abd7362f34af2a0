"""Itemsets by the money they bring in, not only by how often they are bought.

The value of an itemset sums what its items cost in the baskets that hold them all.
A larger set can be worth more than its subsets, so values themselves cut nothing off.
What can be cut off is an itemset whose baskets together, with everything in them, are
worth too little: no larger set does better (Liu, Liao and Choudhary, 2005). Counts
shrink with larger sets as usual.

As in :mod:`basketeer.operators.mining`, each level extends the itemsets of the one before
by later items of the same basket, counts them with a grouped aggregate and is checkpointed.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketeer.functions.thresholds import count_threshold, support_fraction
from basketeer.operators.mining import semi_join
from basketeer.session import checkpointed

MONEY = "decimal(38,2)"


def _money(cents: int) -> Column:
    return F.lit(f"{cents // 100}.{cents % 100:02d}").cast(MONEY)


def valuable_itemsets(items: DataFrame, min_support, min_share, min_count: int = 2) -> DataFrame:
    """Itemsets of two or more in enough baskets and with enough of the money: ``itemset, freq, value, share``.

    ``items`` has one row per basket and item: ``basket_id, item, value``, with a value of at least 0 and two
    decimals. An itemset needs ``ceil(min_support * N)`` of the ``N`` baskets, at least ``min_count``, and
    ``min_share`` of the total value; both are compared exactly. No total value, no itemsets.
    """
    lines = checkpointed(items.select("basket_id", "item", F.col("value").cast(MONEY).alias("value")))
    totals = lines.agg(F.countDistinct("basket_id").alias("n"), F.sum("value").alias("value")).first()
    total = Fraction(totals["value"] or 0)
    threshold = count_threshold(max(totals["n"], 1), min_support=min_support, floor=min_count)
    enough = _money(-(-support_fraction(min_share) * total * 100 // 1))

    worth = lines.groupBy("basket_id").agg(F.sum("value").alias("worth"))
    reach = (F.col("freq") >= threshold) & (F.col("worth") >= enough) & F.lit(total > 0)
    single = checkpointed(lines.join(worth, "basket_id").groupBy("item")
                          .agg(F.count("*").alias("freq"), F.sum("worth").alias("worth")).where(reach).select("item"))
    tail = F.array_sort(F.collect_list(F.struct("item", "value")))
    frontier = semi_join(lines, single, ["item"], single.count()).groupBy("basket_id") \
        .agg(tail.alias("tail"), F.sum("value").alias("worth")).where(F.size("tail") > 1) \
        .select(F.array().cast(f"array<{lines.schema['item'].dataType.simpleString()}>").alias("itemset"),
                F.lit(0).cast(MONEY).alias("value"), "tail", "worth")

    found = None
    size, partners = 0, None
    while True:
        size += 1
        grown = frontier.select("itemset", "value", "worth", "tail", F.posexplode("tail").alias("at", "next")).select(
            F.concat("itemset", F.array("next.item")).alias("itemset"),
            (F.col("value") + F.col("next.value")).cast(MONEY).alias("value"), "worth",
            F.slice("tail", F.col("at") + 2, F.size("tail")).alias("tail"))
        if size == 1:  # single items have been judged
            frontier = checkpointed(grown.where(F.size("tail") > 0))
            continue
        level = checkpointed(grown.groupBy("itemset").agg(
            F.count("*").alias("freq"), F.sum("value").alias("value"), F.sum("worth").alias("worth")).where(reach))
        n = level.count()
        rows = level.where(F.col("value") >= enough).select(
            "itemset", "freq", "value", (F.col("value").cast("double") / F.lit(float(total) or 1.0)).alias("share"))
        found = rows if found is None else found.union(rows)
        if not n:
            return found
        if size == 2:
            partners, n_pairs = checkpointed(
                level.select(F.col("itemset")[0].alias("last"), F.col("itemset")[1].alias("other"))
                .groupBy("last").agg(F.collect_list("other").alias("partners"))), n
        kept = semi_join(grown.where(F.size("tail") > 0), level.select("itemset"), ["itemset"], n)
        # an item can only join if it forms a good pair with the last one
        kept = semi_join(kept.withColumn("last", F.element_at("itemset", -1)), partners, ["last"], n_pairs, how="inner")
        frontier = checkpointed(kept.select("itemset", "value", "worth", F.filter(
            "tail", lambda x: F.array_contains("partners", x["item"])).alias("tail")).where(F.size("tail") > 0))
