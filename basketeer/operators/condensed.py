"""Condensed views of frequent itemsets and top-k itemsets without a threshold.

Closed and maximal itemsets need no search beyond the frequent itemsets: by
monotonicity of support it is enough to look at supersets one item larger,
which each frequent itemset yields by dropping one of its items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketeer.session import checkpointed


def _drop_one(itemsets: DataFrame, by=()) -> DataFrame:
    """``(*by, itemset, sup_freq)``: each immediate subset of every itemset."""
    return (itemsets.where(F.size("itemset") >= 2)
            .select(*by, "itemset", F.col("freq").alias("sup_freq"),
                    F.explode(F.sequence(F.lit(0), F.size("itemset") - 1)).alias("_i"))
            .select(*by, F.filter("itemset", lambda x, j: j != F.col("_i")).alias("itemset"),
                    "sup_freq"))


def maximal_itemsets(itemsets: DataFrame, by=()) -> DataFrame:
    """Frequent itemsets with no frequent proper superset."""
    covered = _drop_one(itemsets, by).select(*by, "itemset").distinct()
    return itemsets.join(covered, [*by, "itemset"], "left_anti")


def closed_itemsets(itemsets: DataFrame, by=()) -> DataFrame:
    """Frequent itemsets with no proper superset in exactly as many baskets."""
    same = (_drop_one(itemsets, by).select(*by, "itemset", F.col("sup_freq").alias("freq"))
            .distinct())
    return itemsets.join(same, [*by, "itemset", "freq"], "left_anti")


def closed_rule_basis(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Rules from which the confidence of every other rule follows, as a product.

    A generator is an itemset that no smaller one matches in count; its closure is the largest itemset in
    the same baskets. Rules lead from each generator to its closure, and to the closed itemsets right above
    that, if confident enough (Luxenburger, 1991; Pasquier and others, 2005). ``itemsets`` has ``itemset, freq,
    support`` and must hold every subset of each itemset.
    """
    counted = itemsets.select("itemset", "freq")
    steps = checkpointed(
        itemsets.where(F.size("itemset") >= 2)
        .select(F.col("itemset").alias("above"), F.col("freq").alias("above_freq"), F.explode("itemset").alias("added"))
        .withColumn("itemset", F.array_remove("above", F.col("added"))).join(counted, "itemset"))
    same = steps.where("above_freq = freq")
    closures = checkpointed(
        counted.join(same.groupBy("itemset").agg(F.collect_list("added").alias("more")), "itemset", "left")
        .select("itemset", "freq", F.when(F.col("more").isNull(), F.col("itemset"))
                .otherwise(F.array_sort(F.concat("itemset", "more"))).alias("closure")))
    generators = closures.join(same.select(F.col("above").alias("itemset")).distinct(), "itemset", "left_anti")
    # a closed set lies right above if every item it adds leads to it
    closed = closures.where(F.col("itemset") == F.col("closure")).select("itemset")
    covers = steps.join(closed, "itemset") \
        .join(closures.select(F.col("itemset").alias("above"), F.col("closure").alias("whole")), "above") \
        .groupBy(F.col("itemset").alias("closure"), "whole").count() \
        .where(F.col("count") == F.size("whole") - F.size("closure")).select("closure", "whole")
    pairs = generators.where(F.col("itemset") != F.col("closure")).withColumn("whole", F.col("closure")) \
        .unionByName(generators.join(covers, "closure"))
    of_whole = itemsets.select(F.col("itemset").alias("whole"), F.col("freq").alias("both"), "support")
    of_rest = counted.select(F.col("itemset").alias("consequent"), F.col("freq").cast("double").alias("fy"))
    return pairs.select(F.col("itemset").alias("antecedent"), F.col("freq").alias("fx"), "whole") \
        .join(of_whole, "whole").withColumn("confidence", F.col("both") / F.col("fx")) \
        .where(F.col("confidence") >= F.lit(float(min_confidence))) \
        .withColumn("consequent", F.array_except("whole", "antecedent")).join(of_rest, "consequent") \
        .select("antecedent", "consequent", F.col("both").alias("freq"), "support", "confidence",
                (F.col("both") * F.round(F.col("both") / F.col("support")) / (F.col("fx") * F.col("fy"))).alias("lift"))


def rank_top(df: DataFrame, order, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its own
    best ``k`` rows and only those are merged, so the window that numbers them
    sees at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
