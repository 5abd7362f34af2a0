"""Itemsets that belong together, however rare: in each, every item often comes with all the others.

The *cohesion* of an itemset is the share of its baskets among those of its most frequent
item (h-confidence; Xiong, Tan and Kumar, 2003). Neither the count nor the cohesion of a set
exceeds that of its subsets, so sets grow level by level like frequent itemsets. A support
threshold alone would be far too low to mine at; what keeps the search small is that items of
very different counts cannot be cohesive. These are taken out of a basket's row before any
pair is counted, so a product on every third receipt is only paired with its equals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketeer.functions.thresholds import support_fraction
from basketeer.operators.mining import prepare_baskets, semi_join
from basketeer.session import checkpointed


def cohesive_itemsets(baskets: DataFrame, min_cohesion, min_count: int, items: str = "items") -> DataFrame:
    """``itemset, freq, cohesion`` of all sets of two or more items that reach both thresholds, inclusive."""
    share = support_fraction(min_cohesion)

    def reaches(freq: Column, top: Column) -> Column:
        return freq * share.denominator >= top * share.numerator

    def comparable(tail: str, low: str, top: str) -> Column:
        """The items of the tail whose counts are near enough to those of the itemset."""
        return F.filter(tail, lambda x: reaches(F.least(low, x["n"]), F.greatest(top, x["n"])))

    prepared = prepare_baskets(baskets, items=items)
    exploded = prepared.select("_bid", F.explode("items").alias("item"))
    single = checkpointed(exploded.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    rows = semi_join(exploded, single, ["item"], single.count(), how="inner") \
        .groupBy("_bid").agg(F.array_sort(F.collect_list(F.struct("item", "n"))).alias("tail"))

    def extended(rows: DataFrame, itemset: Column, low: Column, top: Column) -> DataFrame:
        """Each row with each item ``x`` of its tail, and what follows that item."""
        return rows.select("*", F.posexplode("tail").alias("at", "x")) \
            .select(itemset.alias("itemset"), low.alias("low"), top.alias("top"),
                    F.slice("tail", F.col("at") + 2, F.size("tail") - F.col("at") - 1).alias("tail")) \
            .withColumn("tail", comparable("tail", "low", "top"))

    rows = checkpointed(extended(rows, F.array("x.item"), F.col("x.n"), F.col("x.n")).where(F.size("tail") > 0))
    levels, partners = [], None
    while True:
        longer = extended(rows, F.concat("itemset", F.array("x.item")), F.least("low", "x.n"), F.greatest("top", "x.n"))
        level = checkpointed(longer.groupBy("itemset", "top").agg(F.count("*").alias("freq"))
                             .where((F.col("freq") >= min_count) & reaches(F.col("freq"), F.col("top"))))
        n_sets = level.count()
        levels.append(level)
        if not n_sets:
            break
        if partners is None:
            n_pairs = n_sets
            partners = checkpointed(level.groupBy(F.col("itemset")[0].alias("last"))
                                    .agg(F.collect_set(F.col("itemset")[1]).alias("partners")))
        kept = semi_join(longer.where(F.size("tail") > 0), level.select("itemset"), ["itemset"], n_sets)
        rows = checkpointed(
            semi_join(kept.withColumn("last", F.element_at("itemset", -1)), partners, ["last"], n_pairs, how="inner")
            .withColumn("tail", F.filter("tail", lambda x: F.array_contains("partners", x["item"])))
            .where(F.size("tail") > 0).drop("last", "partners"))
    return reduce(DataFrame.union, levels).select("itemset", "freq", (F.col("freq") / F.col("top")).alias("cohesion"))
