"""Association rules X -> Y from a complete set of frequent itemsets.

For each frequent Z with two or more items and each non-empty proper subset
X, with Y = Z \\ X: ``support = freq(Z) / N``, ``confidence = freq(Z) / freq(X)``
and ``lift = freq(Z) * N / (freq(X) * freq(Y))``, which is the same number for
X -> Y and Y -> X, to the last digit. Y may hold several items. Moving an item from
X to Y never raises the confidence, so only items that follow confidently from all
others of Z can stand in Y. Subsets of these are enumerated as bit masks with an
explode, and the counts of X and Y come from equi-joins back to the itemsets, so the
work stays in Spark however many itemsets there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketeer.session import checkpointed


def _may_follow(itemsets: DataFrame, fx: DataFrame, min_confidence: float, by) -> DataFrame:
    """``(*by, itemset, freq, support, _ys)``: the items that follow confidently from the rest of their itemset."""
    confident = (itemsets.where(F.size("itemset") >= 2)
                 .select(*by, "itemset", "freq", "support", F.explode("itemset").alias("_y"))
                 .select(*by, F.array_remove("itemset", F.col("_y")).alias("antecedent"), "_y", "freq", "support")
                 .join(fx, [*by, "antecedent"])
                 .where(F.col("freq") / F.col("_fx") >= F.lit(float(min_confidence))))
    return (confident.groupBy(*by, F.array_sort(F.concat("antecedent", F.array("_y"))).alias("itemset"), "freq", "support")
            .agg(F.array_sort(F.collect_list("_y")).alias("_ys")))


def _splits(z: DataFrame, by) -> DataFrame:
    """Every (X, Y) split of each itemset whose Y holds nothing but items of ``_ys``."""
    whole = F.when(F.size("_ys") == F.size("itemset"), 1).otherwise(0)  # leaves nothing for X
    masks = F.sequence(F.lit(1).cast("bigint"), F.expr("shiftleft(1L, size(_ys))") - 1 - whole)
    return (z.select("*", F.explode(masks).alias("_m"))
            .withColumn("consequent", F.filter("_ys", lambda y, i: F.getbit("_m", i) == 1))
            .select(*by, "freq", "support", F.array_except("itemset", "consequent").alias("antecedent"), "consequent"))


def derive_rules(itemsets: DataFrame, min_confidence: float, by=()) -> DataFrame:
    """Rules with ``confidence >= min_confidence`` (inclusive).

    ``itemsets`` has ``*by, itemset, freq, support`` and must hold every
    subset of each itemset, all in ascending order, as any frequent-itemset miner here returns.
    """
    by = [by] if isinstance(by, str) else list(by)
    fx = itemsets.select(*by, F.col("itemset").alias("antecedent"), F.col("freq").alias("_fx"))
    confident = (_splits(_may_follow(itemsets, fx, min_confidence, by), by).join(fx, [*by, "antecedent"])
                 .withColumn("confidence", F.col("freq") / F.col("_fx"))
                 .where(F.col("confidence") >= F.lit(float(min_confidence))))
    return _with_lift(confident, itemsets, by)


def _with_lift(confident: DataFrame, itemsets: DataFrame, by) -> DataFrame:
    fy = itemsets.select(*by, F.col("itemset").alias("consequent"), F.col("freq").cast("double").alias("_fy"))
    n_baskets = F.round(F.col("freq") / F.col("support"))
    return (confident.join(fy, [*by, "consequent"])
            .select(*by, "antecedent", "consequent", "freq", "support", "confidence",
                    (F.col("freq") * n_baskets / (F.col("_fx") * F.col("_fy"))).alias("lift")))


def rules_by_consequent_level(itemsets: DataFrame, min_confidence: float, by=()) -> DataFrame:
    """The rules of :func:`derive_rules`, without trying every split of an itemset.

    Moving an item from the antecedent to the consequent never raises the confidence. So consequents
    start with one item and grow level by level: two confident ones of an itemset that differ in their
    last item make one of the next level. Wide itemsets with few confident rules stay cheap.
    """
    by = [by] if isinstance(by, str) else list(by)
    fx = itemsets.select(*by, F.col("itemset").alias("antecedent"), F.col("freq").alias("_fx"))
    candidates = itemsets.where(F.size("itemset") >= 2) \
        .select(*by, "itemset", "freq", "support", F.explode("itemset").alias("_y")) \
        .withColumn("consequent", F.array("_y")).drop("_y")
    found, level = None, 1
    while True:
        confident = checkpointed(
            candidates.withColumn("antecedent", F.array_except("itemset", "consequent")).join(fx, [*by, "antecedent"])
            .withColumn("confidence", F.col("freq") / F.col("_fx"))
            .where(F.col("confidence") >= F.lit(float(min_confidence))))
        found = confident if found is None else found.unionByName(confident)
        if confident.isEmpty():
            return _with_lift(found, itemsets, by)
        level += 1
        siblings = confident.where(F.size("itemset") > level) \
            .groupBy(*by, "itemset", "freq", "support", F.slice("consequent", 1, level - 2).alias("_head")) \
            .agg(F.array_sort(F.collect_list(F.element_at("consequent", -1))).alias("_lasts"))
        candidates = siblings.select("*", F.posexplode("_lasts").alias("_i", "_x")) \
            .select("*", F.explode(F.slice("_lasts", F.col("_i") + 2, F.size("_lasts"))).alias("_y")) \
            .select(*by, "itemset", "freq", "support", F.concat("_head", F.array("_x", "_y")).alias("consequent"))
