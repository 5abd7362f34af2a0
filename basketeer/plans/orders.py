"""Baskets of order lines: which part brands and part types are ordered together.

One basket per ``l_orderkey``, holding the distinct ``p_brand`` (or
``p_type``) of its lines' parts. Parts are a dimension table joined on
``l_partkey``; orders with no matching part drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketeer.operators.mining import frequent_itemsets
from basketeer.operators.rules import derive_rules
from basketeer.operators.text import word_count
from basketeer.plans.mining_sql import itemsets_sql, rules_sql, support_thresholds
from basketeer.sources.tables import read_table


def part_baskets(spark: SparkSession, tables: str, attribute: str = "p_brand") -> DataFrame:
    """``(basket_id, items)``: the distinct part attribute values of each order."""
    lines = read_table(spark, tables, "lineitem", ["l_orderkey", "l_partkey"])
    parts = read_table(spark, tables, "part", ["p_partkey", attribute])
    return (lines.join(parts, lines.l_partkey == parts.p_partkey)
            .where(F.col(attribute).isNotNull())
            .groupBy(F.col("l_orderkey").alias("basket_id"))
            .agg(F.array_sort(F.collect_set(attribute)).alias("items")))


def order_brand_itemsets(spark: SparkSession, tables: str, min_support=0.003,
                         method: str = "apriori") -> DataFrame:
    """Brand itemsets ordered together in at least 0.3% of orders."""
    return frequent_itemsets(part_baskets(spark, tables), min_support=min_support, method=method)


def order_brand_rules(spark: SparkSession, tables: str, min_support=0.003,
                      min_confidence: float = 0.15) -> DataFrame:
    """Brand rules X -> Y over orders."""
    return derive_rules(order_brand_itemsets(spark, tables, min_support), min_confidence)


def order_type_rules(spark: SparkSession, tables: str, min_support=0.055,
                     min_confidence: float = 0.24) -> DataFrame:
    """Part-type rules over orders; consequents often hold several types."""
    itemsets = frequent_itemsets(part_baskets(spark, tables, "p_type"), min_support=min_support)
    return derive_rules(itemsets, min_confidence)


def document_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every token over the text of all documents."""
    return word_count(read_table(spark, tables, "documents", ["text"]), "text")


# Reference SQL (DuckDB) over the tables registered as views under their names.

def _part_items(attribute: str) -> str:
    return f"""items AS (
  SELECT DISTINCT 0 AS g, l_orderkey AS basket_id, {attribute} AS item
  FROM lineitem JOIN part ON l_partkey = p_partkey WHERE {attribute} IS NOT NULL
)"""


ORDER_BRAND_ITEMSETS_SQL = itemsets_sql(_part_items("p_brand") + ",\n" + support_thresholds(3, 1000))

ORDER_BRAND_RULES_SQL = rules_sql(_part_items("p_brand") + ",\n" + support_thresholds(3, 1000),
                                  "0.15")

ORDER_TYPE_RULES_SQL = rules_sql(_part_items("p_type") + ",\n" + support_thresholds(55, 1000),
                                 "0.24")

DOCUMENT_TOKEN_COUNTS_SQL = r"""
SELECT token, count(*) AS freq
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM documents)
GROUP BY token
"""
