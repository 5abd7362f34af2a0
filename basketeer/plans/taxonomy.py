"""Baskets over the product taxonomy: brands, departments, subcategories, levels.

Lines are matched to the product catalogue with an inner join; the catalogue
has a fixed size, so Spark broadcasts it by its measured file size. Lines with
a null or unknown product drop out of these analyses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketeer.operators.mining import frequent_itemsets
from basketeer.operators.rules import derive_rules
from basketeer.plans.mining_sql import (RULES_CTES, frequent_itemsets_ctes, itemsets_sql,
                                        rules_sql, support_thresholds)
from basketeer.plans.receipts import receipt_lines, sold
from basketeer.session import scratch_path
from basketeer.sources.results import write_parquet
from basketeer.sources.tables import read_table


def _attribute_baskets(spark: SparkSession, tables: str, attribute: str) -> DataFrame:
    """Per receipt, the distinct non-null values of a product attribute on sold lines."""
    lines = sold(receipt_lines(spark, tables, ["receipt_id", "product_id", "line_status"]))
    products = read_table(spark, tables, "products", ["product_id", attribute])
    return (lines.join(products, "product_id", "inner")
            .where(F.col(attribute).isNotNull())
            .groupBy("receipt_id")
            .agg(F.array_sort(F.collect_set(attribute)).alias("items")))


def brand_itemsets(spark: SparkSession, tables: str, min_support=0.01) -> DataFrame:
    """Frequent brand itemsets over receipts."""
    return frequent_itemsets(_attribute_baskets(spark, tables, "brand"), min_support=min_support)


def department_pair_lift(spark: SparkSession, tables: str) -> DataFrame:
    """Every pair of departments bought together, with support and lift."""
    baskets = _attribute_baskets(spark, tables, "department")
    sets = frequent_itemsets(baskets, min_count=1, max_size=2).cache()
    singles = sets.where(F.size("itemset") == 1).select(
        F.col("itemset")[0].alias("dept"), F.col("freq").alias("n"),
        (F.col("freq") / F.col("support")).alias("_N"))
    pairs = sets.where(F.size("itemset") == 2).select(
        F.col("itemset")[0].alias("dept_a"), F.col("itemset")[1].alias("dept_b"),
        F.col("freq").alias("n_both"), "support")
    a = singles.select(F.col("dept").alias("dept_a"), F.col("n").alias("n_a"), "_N")
    b = singles.select(F.col("dept").alias("dept_b"), F.col("n").alias("n_b"))
    return (pairs.join(a, "dept_a").join(b, "dept_b")
            .select("dept_a", "dept_b", "n_both", "support",
                    (F.col("n_both") * F.col("_N") / (F.col("n_a").cast("double") * F.col("n_b")))
                    .alias("lift")))


def subcategory_rules(spark: SparkSession, tables: str, min_support=0.01,
                      min_confidence: float = 0.25) -> DataFrame:
    """Rules with product subcategories as items."""
    itemsets = frequent_itemsets(_attribute_baskets(spark, tables, "subcategory"),
                                 min_support=min_support)
    return derive_rules(itemsets, min_confidence)


def subcategory_rules_job(spark: SparkSession, tables: str, out: str | None = None,
                          mode: str = "errorifexists") -> DataFrame:
    """Write the subcategory rules as Parquet and return the written table."""
    path = out if out is not None else scratch_path(spark, "subcategory_rules")
    write_parquet(subcategory_rules(spark, tables), path, mode)
    return spark.read.parquet(path)


# Item prefixes of the four taxonomy levels, from the top down.
LEVEL_PREFIXES = [("department", "d:"), ("category", "c:"), ("subcategory", "s:"),
                  ("product_id", "p:")]
_LEVEL_ITEMS = ["_d", "_c", "_s", "_p"]


def _level_items(products: DataFrame) -> DataFrame:
    """``product_id`` and its four taxonomy items ``_d, _c, _s, _p``."""
    return products.select("product_id", *[
        F.concat(F.lit(prefix), F.col(col).cast("string")).alias(name)
        for (col, prefix), name in zip(LEVEL_PREFIXES, _LEVEL_ITEMS)])


def taxonomy_ancestor_pairs(products: DataFrame) -> DataFrame:
    """Sorted pairs of items where one is an ancestor of the other in some product."""
    levels = _level_items(products)
    cols = _LEVEL_ITEMS
    pairs = None
    for i, upper in enumerate(cols):
        for lower in cols[i + 1:]:
            p = levels.select(F.array_sort(F.array(upper, lower)).alias("itemset"))
            pairs = p if pairs is None else pairs.unionByName(p)
    return pairs.distinct()


def generalized_rules(spark: SparkSession, tables: str, min_support=0.02,
                      min_confidence: float = 0.3) -> DataFrame:
    """Rules mixing products with their subcategory, category and department.

    Each sold line contributes its product and all three ancestors. Itemsets
    holding an item together with one of its ancestors are excluded: such a
    rule restates the taxonomy rather than a shopping pattern.
    """
    products = read_table(spark, tables, "products",
                          ["product_id", "department", "category", "subcategory"])
    lines = sold(receipt_lines(spark, tables, ["receipt_id", "product_id", "line_status"]))
    levels = _level_items(products)
    baskets = (lines.join(levels, "product_id", "inner")
               .select("receipt_id", F.explode(F.array(*_LEVEL_ITEMS))
                       .alias("item"))
               .groupBy("receipt_id").agg(F.array_sort(F.collect_set("item")).alias("items")))
    itemsets = frequent_itemsets(baskets, min_support=min_support,
                                 exclude_pairs=taxonomy_ancestor_pairs(products))
    return derive_rules(itemsets, min_confidence)


# Reference SQL (DuckDB) over the tables registered as views under their names.

DEPARTMENT_PAIRS_SQL = """
WITH bd AS (
  SELECT DISTINCT l.receipt_id, p.department FROM receipt_lines l
  JOIN products p USING (product_id) WHERE l.line_status = 'sold'
), n AS (SELECT count(DISTINCT receipt_id) AS n FROM bd),
single AS (SELECT department, count(*) AS c FROM bd GROUP BY department)
SELECT a.department AS dept_a, b.department AS dept_b, count(*) AS n_both,
       count(*) / (SELECT n FROM n) AS support,
       count(*) * (SELECT n FROM n) / (sa.c * sb.c) AS lift
FROM bd a JOIN bd b ON a.receipt_id = b.receipt_id AND a.department < b.department
JOIN single sa ON sa.department = a.department JOIN single sb ON sb.department = b.department
GROUP BY a.department, b.department, sa.c, sb.c
"""


def _attribute_items(attribute: str) -> str:
    return f"""items AS (
  SELECT DISTINCT 0 AS g, l.receipt_id AS basket_id, p.{attribute} AS item
  FROM receipt_lines l JOIN products p USING (product_id)
  WHERE l.line_status = 'sold' AND p.{attribute} IS NOT NULL
)"""


BRAND_ITEMSETS_SQL = itemsets_sql(_attribute_items("brand") + ",\n" + support_thresholds(1, 100))

SUBCATEGORY_RULES_SQL = rules_sql(_attribute_items("subcategory") + ",\n"
                                  + support_thresholds(1, 100), "0.25")


GENERALIZED_RULES_SQL = f"""
WITH lv AS (
  SELECT product_id, 'd:' || department AS d, 'c:' || category AS c,
         's:' || subcategory AS s, 'p:' || CAST(product_id AS VARCHAR) AS p FROM products
), items AS (
  SELECT DISTINCT 0 AS g, l.receipt_id AS basket_id, unnest([lv.d, lv.c, lv.s, lv.p]) AS item
  FROM receipt_lines l JOIN lv USING (product_id) WHERE l.line_status = 'sold'
),
{support_thresholds(2, 100)},
anc AS (
  SELECT DISTINCT least(u, v) AS u, greatest(u, v) AS v FROM (
    SELECT d AS u, c AS v FROM lv UNION ALL SELECT d, s FROM lv UNION ALL SELECT d, p FROM lv
    UNION ALL SELECT c, s FROM lv UNION ALL SELECT c, p FROM lv UNION ALL SELECT s, p FROM lv)
),
{frequent_itemsets_ctes(excluded_pairs="anc")},
{RULES_CTES}
SELECT antecedent, consequent, freq, support, confidence, lift FROM scored
WHERE confidence >= 0.3
"""
