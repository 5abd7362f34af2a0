"""What the mined itemsets say about the range: earnings, reliable rules, substitutes and groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketeer.operators.components import connected_components
from basketeer.operators.condensed import closed_rule_basis
from basketeer.operators.mining import frequent_itemsets
from basketeer.operators.rules import derive_rules, rules_by_consequent_level
from basketeer.operators.significance import benjamini_hochberg, rule_chances
from basketeer.operators.substitutes import rarely_joint_pairs
from basketeer.operators.valuable import valuable_itemsets
from basketeer.plans.mining_sql import rules_sql, sold_items, support_thresholds
from basketeer.plans.quality import dedupe_lines
from basketeer.plans.receipts import (ITEMSET_SUPPORT, LINE_COLUMNS, RULE_CONFIDENCE, load_sold_baskets, receipt_itemsets,
                                      receipt_lines, sold)
from basketeer.plans.taxonomy import _attribute_baskets, _attribute_items
from basketeer.session import checkpointed, scratch_path
from basketeer.sources.results import write_parquet


def _written(result: DataFrame, out: str | None, name: str, mode: str) -> DataFrame:
    spark = result.sparkSession
    path = out if out is not None else scratch_path(spark, name)
    write_parquet(result, path, mode)
    return spark.read.parquet(path)


def revenue_itemsets(lines: DataFrame, min_support=0.001, min_share=0.001) -> DataFrame:
    """Products bought together that earn at least 0.1% of all money, in at least 0.1% of the baskets.

    Each till line counts once, however often it was delivered, if it is sold and has a product, a price of 0 or
    more and a positive quantity.
    """
    paid = sold(dedupe_lines(lines)).where("unit_price >= 0 AND qty > 0")
    money = paid.groupBy(F.col("receipt_id").alias("basket_id"), F.col("product_id").alias("item")) \
        .agg(F.sum(F.col("qty") * F.col("unit_price")).alias("value"))
    return valuable_itemsets(money, min_support, min_share).select(
        "itemset", "freq", F.col("value").alias("revenue"), F.col("share").alias("revenue_share"))


def revenue_itemsets_job(spark: SparkSession, tables: str, out: str | None = None,
                         mode: str = "errorifexists") -> DataFrame:
    """Write the itemsets that earn the most as Parquet and return the written table."""
    return _written(revenue_itemsets(receipt_lines(spark, tables, LINE_COLUMNS)), out, "revenue_itemsets", mode)


def significant_rules_job(spark: SparkSession, tables: str, out: str | None = None,
                          mode: str = "errorifexists") -> DataFrame:
    """Write the standard rules that chance does not explain, at a false discovery rate of 5%."""
    itemsets = checkpointed(receipt_itemsets(spark, tables))
    rules = checkpointed(rule_chances(derive_rules(itemsets, RULE_CONFIDENCE), itemsets))
    return _written(benjamini_hochberg(rules), out, "significant_rules", mode)


def department_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Which further departments belong to a trip: rules at 80% confidence, with consequents of any size."""
    itemsets = checkpointed(frequent_itemsets(_attribute_baskets(spark, tables, "department"), min_support=ITEMSET_SUPPORT))
    return rules_by_consequent_level(itemsets, 0.8).select(F.size("consequent").alias("consequent_level"), "*")


def product_rule_basis(spark: SparkSession, tables: str) -> DataFrame:
    """The few product rules from which the confidence of all standard rules follows."""
    return closed_rule_basis(checkpointed(receipt_itemsets(spark, tables)), RULE_CONFIDENCE)


def substitute_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Product pairs bought together at most half as often as chance would give."""
    return rarely_joint_pairs(load_sold_baskets(spark, tables)).withColumnsRenamed({"a": "product_a", "b": "product_b"})


def product_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Frequently bought products, grouped by chains of pairs that sell together at twice the rate of chance."""
    itemsets = checkpointed(receipt_itemsets(spark, tables, max_size=2))
    single = itemsets.where(F.size("itemset") == 1).select(F.col("itemset")[0].alias("item"), F.col("freq").alias("n"))
    pairs = itemsets.where(F.size("itemset") == 2) \
        .select(F.col("itemset")[0].alias("a"), F.col("itemset")[1].alias("b"), "freq",
                F.round(F.col("freq") / F.col("support")).cast("decimal(38,0)").alias("baskets"))
    links = pairs.join(single.select(F.col("item").alias("a"), F.col("n").alias("n_a")), "a") \
        .join(single.select(F.col("item").alias("b"), F.col("n").alias("n_b")), "b") \
        .where(F.col("freq") * F.col("baskets") >= 2 * F.col("n_a").cast("decimal(38,0)") * F.col("n_b"))
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("group_id"), "group_size")


# Reference SQL (DuckDB) over the tables registered as views under their names.

DEPARTMENT_RULES_SQL = "SELECT len(consequent)::INTEGER AS consequent_level, * FROM (" + rules_sql(
    _attribute_items("department") + ",\n" + support_thresholds(3, 1000), "0.8") + ")"

SUBSTITUTE_PAIRS_SQL = f"""
WITH {sold_items()},
n AS (SELECT count(DISTINCT basket_id)::HUGEINT AS n FROM items),
single AS (SELECT item, count(*)::HUGEINT AS c FROM items GROUP BY item),
met AS (
  SELECT x.item AS a, y.item AS b, count(*) AS n_both
  FROM items x JOIN items y ON x.basket_id = y.basket_id AND x.item < y.item GROUP BY ALL
), pairs AS (
  SELECT a.item AS product_a, b.item AS product_b, coalesce(n_both, 0)::BIGINT AS n_both, a.c * b.c AS product, n
  FROM single a JOIN single b ON a.item < b.item CROSS JOIN n LEFT JOIN met ON met.a = a.item AND met.b = b.item
  WHERE a.c * b.c >= 10 * n
)
SELECT product_a, product_b, n_both, product / n AS expected, n_both / (product / n) AS lift
FROM pairs WHERE 2 * n_both * n <= product
"""

PRODUCT_GROUPS_SQL = f"""
WITH RECURSIVE {sold_items()},
n AS (SELECT count(DISTINCT basket_id) AS n FROM items),
single AS (SELECT item, count(*) AS c FROM items GROUP BY item HAVING count(*) >= (SELECT (3 * n + 999) // 1000 FROM n)),
often AS (SELECT i.* FROM items i SEMI JOIN single s ON s.item = i.item),
met AS (
  SELECT x.item AS a, y.item AS b, count(*) AS c
  FROM often x JOIN often y ON x.basket_id = y.basket_id AND x.item <> y.item GROUP BY ALL
), links AS (
  SELECT met.a, met.b FROM met JOIN single x ON x.item = met.a JOIN single y ON y.item = met.b CROSS JOIN n
  WHERE met.c >= (3 * n + 999) // 1000 AND met.c * n >= 2 * x.c * y.c
), reached(a, b) AS (
  SELECT a, a FROM links UNION SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), groups AS (SELECT a AS product_id, min(b) AS group_id FROM reached GROUP BY a)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""
