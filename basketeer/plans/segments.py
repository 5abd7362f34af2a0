"""Itemsets and rules mined separately per segment: store, store format, period.

Every segment is a grouping value, so all segments are mined in the same
Spark jobs, each at a threshold scaled to its own number of baskets. A store
with a fifth of all receipts is simply a group with more rows; the counts are
keyed by ``(segment, itemset)`` and partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketeer.operators.mining import grouped_frequent_itemsets
from basketeer.plans.mining_sql import itemsets_sql, rules_sql, support_thresholds
from basketeer.operators.rules import derive_rules
from basketeer.plans.receipts import load_sold_baskets
from basketeer.sources.tables import read_table


def _with_header(spark: SparkSession, tables: str, columns) -> DataFrame:
    """Sold baskets joined to their receipt header; baskets without one are left out."""
    headers = read_table(spark, tables, "receipts", ["receipt_id", *columns])
    return load_sold_baskets(spark, tables).join(headers, "receipt_id", "inner")


def store_local_itemsets(spark: SparkSession, tables: str, min_support=0.01,
                         floor: int = 2) -> DataFrame:
    """Each store's frequent itemsets at ``max(2, ceil(1% of its baskets))``."""
    baskets = _with_header(spark, tables, ["store_id"]).where(F.col("store_id").isNotNull())
    return grouped_frequent_itemsets(baskets, by=["store_id"], min_support=min_support,
                                     floor=floor)


def format_rules(spark: SparkSession, tables: str, min_support=0.005, floor: int = 2,
                 min_confidence: float = 0.3) -> DataFrame:
    """Rules mined per store format (hyper, super, express, online)."""
    stores = read_table(spark, tables, "stores", ["store_id", "store_format"])
    baskets = (_with_header(spark, tables, ["store_id"]).join(stores, "store_id", "inner")
               .where(F.col("store_format").isNotNull()))
    itemsets = grouped_frequent_itemsets(baskets, by=["store_format"],
                                         min_support=min_support, floor=floor)
    return derive_rules(itemsets, min_confidence, by=["store_format"])


# Reference SQL (DuckDB) over the tables registered as views under their names.

_STORE_ITEMS = """items AS (
  SELECT DISTINCT r.store_id AS g, l.receipt_id AS basket_id, l.product_id AS item
  FROM receipt_lines l JOIN receipts r USING (receipt_id)
  WHERE l.line_status = 'sold' AND l.product_id IS NOT NULL AND r.store_id IS NOT NULL
)"""

STORE_ITEMSETS_SQL = itemsets_sql(_STORE_ITEMS + ",\n" + support_thresholds(1, 100, floor=2),
                                  group_as="store_id")

_FORMAT_ITEMS = """items AS (
  SELECT DISTINCT s.store_format AS g, l.receipt_id AS basket_id, l.product_id AS item
  FROM receipt_lines l JOIN receipts r USING (receipt_id) JOIN stores s USING (store_id)
  WHERE l.line_status = 'sold' AND l.product_id IS NOT NULL AND s.store_format IS NOT NULL
)"""

FORMAT_RULES_SQL = rules_sql(_FORMAT_ITEMS + ",\n" + support_thresholds(5, 1000, floor=2), "0.3",
                             group_as="store_format")
