"""Baskets of sold products per receipt, and the itemsets and rules mined from them.

A basket is the set of distinct non-null products on the ``sold`` lines of one
receipt. Repeated deliveries of a till line, the same product on several lines
and arrival order change nothing, because a basket is a set. Building baskets
is one shuffle on ``receipt_id``; receipts are short, so no group is hot even
when one store or one product dominates the feed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketeer.plans.mining_sql import (count_thresholds, itemsets_sql,
                                        rules_sql, sold_items, support_thresholds)
from basketeer.operators.condensed import closed_itemsets, maximal_itemsets, rank_top
from basketeer.operators.containment import count_candidates
from basketeer.operators.mining import frequent_itemsets
from basketeer.operators.rules import derive_rules
from basketeer.session import scratch_path
from basketeer.sources.results import write_itemsets_text, write_parquet
from basketeer.sources.tables import read_table

# Thresholds of the standard receipt analyses: itemsets at 0.3% of baskets and
# rules at 20% confidence.
ITEMSET_SUPPORT = 0.003
RULE_CONFIDENCE = 0.2

LINE_COLUMNS = ["receipt_id", "line_no", "product_id", "qty", "unit_price",
                "line_status", "scanned_at", "received_at"]


def receipt_lines(spark: SparkSession, tables: str, columns=None) -> DataFrame:
    return read_table(spark, tables, "receipt_lines", columns)


def sold(lines: DataFrame) -> DataFrame:
    """Lines that enter baskets: status ``sold`` and a known product id."""
    return lines.where((F.col("line_status") == "sold") & F.col("product_id").isNotNull())


def sold_baskets(lines: DataFrame, item: str | Column = "product_id",
                 with_time: bool = False) -> DataFrame:
    """``(receipt_id, items[, basket_time])`` from sold lines.

    ``basket_time`` is the earliest ``scanned_at`` of the basket's sold lines.
    """
    item_col = F.col(item) if isinstance(item, str) else item
    aggs = [F.array_sort(F.collect_set(item_col)).alias("items")]
    if with_time:
        aggs.append(F.min("scanned_at").alias("basket_time"))
    return sold(lines).groupBy("receipt_id").agg(*aggs)


def load_sold_baskets(spark: SparkSession, tables: str, with_time: bool = False) -> DataFrame:
    cols = ["receipt_id", "product_id", "line_status"] + (["scanned_at"] if with_time else [])
    return sold_baskets(receipt_lines(spark, tables, cols), with_time=with_time)


def _job_output(spark: SparkSession, out: str | None, name: str) -> str:
    return out if out is not None else scratch_path(spark, name)


# --- baskets -----------------------------------------------------------------

def table_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Every receipt's distinct non-null products, whatever the line status."""
    lines = receipt_lines(spark, tables, ["receipt_id", "product_id"])
    return (lines.where(F.col("product_id").isNotNull()).groupBy("receipt_id")
            .agg(F.array_sort(F.collect_set("product_id")).alias("items")))


def receipt_baskets(lines: DataFrame) -> DataFrame:
    """``(receipt_id, items, n_lines)``: n_lines counts distinct sold line numbers."""
    return (sold(lines).groupBy("receipt_id")
            .agg(F.array_sort(F.collect_set("product_id")).alias("items"),
                 F.size(F.collect_set("line_no")).cast("bigint").alias("n_lines")))


def receipt_baskets_job(spark: SparkSession, tables: str, out: str | None = None,
                        mode: str = "errorifexists") -> DataFrame:
    """Write one basket per receipt as Parquet and return the written table."""
    path = _job_output(spark, out, "receipt_baskets")
    lines = receipt_lines(spark, tables, ["receipt_id", "line_no", "product_id", "line_status"])
    write_parquet(receipt_baskets(lines), path, mode)
    return spark.read.parquet(path)


# --- itemsets ------------------------------------------------------------------

def receipt_itemsets(spark: SparkSession, tables: str, min_support=ITEMSET_SUPPORT,
                     min_count=None, max_size=None) -> DataFrame:
    """Frequent product itemsets over all receipts."""
    baskets = load_sold_baskets(spark, tables)
    if min_count is not None:
        return frequent_itemsets(baskets, min_count=min_count, max_size=max_size)
    return frequent_itemsets(baskets, min_support=min_support, max_size=max_size)


def receipt_itemsets_job(spark: SparkSession, tables: str, out: str | None = None,
                         mode: str = "errorifexists") -> DataFrame:
    """Mine itemsets at 0.3% support, write them as Parquet, return the table."""
    path = _job_output(spark, out, "receipt_itemsets")
    write_parquet(receipt_itemsets(spark, tables), path, mode)
    return spark.read.parquet(path)


def product_itemsets(spark: SparkSession, tables: str, min_count: int = 50) -> DataFrame:
    """Frequent product itemsets at an absolute basket count (50 by default)."""
    return receipt_itemsets(spark, tables, min_count=min_count)


def product_pairs(spark: SparkSession, tables: str, min_support=0.002) -> DataFrame:
    """Frequent single products and pairs only (itemsets of at most two)."""
    return receipt_itemsets(spark, tables, min_support=min_support, max_size=2)


def itemsets_text_roundtrip(spark: SparkSession, tables: str, out: str | None = None,
                            mode: str = "errorifexists") -> DataFrame:
    """Write the standard itemsets as ``items<TAB>freq`` text and read the lines back."""
    path = _job_output(spark, out, "itemsets_text")
    write_itemsets_text(receipt_itemsets(spark, tables), path, mode=mode)
    return spark.read.text(path).withColumnRenamed("value", "line")


def closed_product_itemsets(spark: SparkSession, tables: str) -> DataFrame:
    return closed_itemsets(receipt_itemsets(spark, tables))


def maximal_product_itemsets(spark: SparkSession, tables: str) -> DataFrame:
    return maximal_itemsets(receipt_itemsets(spark, tables))


# --- rules ---------------------------------------------------------------------

def receipt_rules(spark: SparkSession, tables: str, min_support=ITEMSET_SUPPORT,
                  min_confidence=RULE_CONFIDENCE, min_count=None) -> DataFrame:
    """All rules X -> Y over receipts with support, confidence and lift."""
    itemsets = receipt_itemsets(spark, tables, min_support=min_support, min_count=min_count)
    return derive_rules(itemsets, min_confidence)


def receipt_rules_job(spark: SparkSession, tables: str, out: str | None = None,
                      mode: str = "errorifexists") -> DataFrame:
    """Mine rules (0.3% support, 20% confidence), write Parquet, return the table."""
    path = _job_output(spark, out, "receipt_rules")
    write_parquet(receipt_rules(spark, tables), path, mode)
    return spark.read.parquet(path)


def product_rules(spark: SparkSession, tables: str, min_count: int = 50,
                  min_confidence: float = 0.5) -> DataFrame:
    """Rules from the itemsets in at least ``min_count`` baskets."""
    return receipt_rules(spark, tables, min_count=min_count, min_confidence=min_confidence)


def rules_parquet_roundtrip(spark: SparkSession, tables: str, out: str | None = None,
                            mode: str = "errorifexists") -> DataFrame:
    """Write the standard rules as Parquet and read them back."""
    path = _job_output(spark, out, "rules_parquet")
    write_parquet(receipt_rules(spark, tables), path, mode)
    return spark.read.parquet(path)


def top_rules_by_lift(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The ``k`` rules of highest lift, ties by support, antecedent, consequent."""
    rules = receipt_rules(spark, tables)
    order = [F.col("lift").desc(), F.col("support").desc(),
             F.col("antecedent").asc(), F.col("consequent").asc()]
    return rank_top(rules, order, k).select(
        "rank", "antecedent", "consequent", "freq", "support", "confidence", "lift")


def cross_sell(rules: DataFrame, product_id, k: int = 10) -> DataFrame:
    """The ``k`` best consequents of rules whose antecedent is exactly the product."""
    own = rules.where(F.col("antecedent") == F.array(F.lit(product_id).cast("bigint")))
    order = [F.col("confidence").desc(), F.col("lift").desc(), F.col("consequent").asc()]
    return rank_top(own, order, k).select("rank", "consequent", "freq", "confidence", "lift")


def cross_sell_for_product(spark: SparkSession, tables: str, product_id=None,
                           k: int = 10) -> DataFrame:
    """Recommendations for one product from the standard receipt rules.

    Without ``product_id`` the product with the most single-product rules is
    used (ties to the smaller id), so the report is never empty by accident.
    """
    rules = receipt_rules(spark, tables).cache()
    if product_id is None:
        single = rules.where(F.size("antecedent") == 1) \
            .groupBy(F.col("antecedent")[0].alias("p")).count() \
            .orderBy(F.col("count").desc(), F.col("p")).limit(1).collect()
        if not single:
            return cross_sell(rules, -1, k)
        product_id = single[0]["p"]
    return cross_sell(rules, product_id, k)


# --- counting and summaries ------------------------------------------------------

def basket_size_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Receipts per basket size (distinct sold products), with their share."""
    sizes = load_sold_baskets(spark, tables).select(F.size("items").alias("basket_size"))
    hist = sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("n_baskets"))
    total = hist.agg(F.sum("n_baskets")).first()[0] or 0
    return hist.select(F.col("basket_size").cast("int"), "n_baskets",
                       (F.col("n_baskets") / F.lit(max(total, 1))).alias("share"))


def item_support_vs_occurrences(spark: SparkSession, tables: str) -> DataFrame:
    """Per product: distinct sold lines, baskets holding it, support, lines per basket."""
    lines = sold(receipt_lines(spark, tables, ["receipt_id", "line_no", "product_id",
                                               "line_status"]))
    distinct_lines = lines.select("receipt_id", "line_no", "product_id").distinct()
    per_basket = (distinct_lines.groupBy("product_id", "receipt_id")
                  .agg(F.count(F.lit(1)).alias("_lines")))
    n = lines.select("receipt_id").distinct().count()
    return (per_basket.groupBy("product_id")
            .agg(F.sum("_lines").cast("bigint").alias("n_lines"),
                 F.count(F.lit(1)).alias("n_baskets"))
            .select("product_id", "n_lines", "n_baskets",
                    (F.col("n_baskets") / F.lit(max(n, 1))).alias("support"),
                    (F.col("n_lines") / F.col("n_baskets")).alias("lines_per_basket")))


def sum_qty_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Total quantity (64-bit) and row count per product over every delivered row."""
    from basketeer.operators.text import sum_by_key
    lines = receipt_lines(spark, tables, ["product_id", "qty"])
    return sum_by_key(lines, ["product_id"], "qty", out="total_qty", count="n_rows")


def bundles(spark: SparkSession, tables: str) -> DataFrame:
    """``(bundle_id, itemset)``: each bundle's distinct non-null products."""
    items = read_table(spark, tables, "bundle_items", ["bundle_id", "product_id"])
    return (items.where(F.col("product_id").isNotNull()).groupBy("bundle_id")
            .agg(F.array_sort(F.collect_set("product_id")).alias("itemset")))


def bundle_support(spark: SparkSession, tables: str) -> DataFrame:
    """Baskets containing every product of each bundle (0 when none)."""
    baskets = load_sold_baskets(spark, tables)
    n = baskets.count()
    proposed = bundles(spark, tables)
    counts = count_candidates(baskets, proposed.select("itemset"))
    return (proposed.join(counts, "itemset", "left")
            .select("bundle_id", "itemset", F.size("itemset").cast("int").alias("n_items"),
                    F.coalesce("freq", F.lit(0).cast("bigint")).alias("freq"))
            .withColumn("support", F.col("freq") / F.lit(max(n, 1))))


def bundle_pair_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Baskets holding both products of every pair proposed together in a bundle.

    Counts are exact, which satisfies any one-sided error allowance; the pair
    list is bounded by the bundle catalogue, not by the receipts.
    """
    proposed = bundles(spark, tables)
    pairs = (proposed.select("itemset", F.posexplode("itemset").alias("_i", "a"))
             .select("a", F.explode(F.slice("itemset", F.col("_i") + 2,
                                            F.size("itemset") - F.col("_i") - 1)).alias("b"))
             .select(F.array("a", "b").alias("itemset")).distinct())
    counts = count_candidates(load_sold_baskets(spark, tables), pairs)
    return counts.select(F.col("itemset")[0].alias("product_a"),
                         F.col("itemset")[1].alias("product_b"),
                         F.col("freq").cast("double").alias("est_baskets"))


def rules_without_bag(spark: SparkSession, tables: str, bag_sku: str = "HOU-000001") -> DataFrame:
    """Standard rules after removing the carrier bag (by SKU) from every basket."""
    lines = receipt_lines(spark, tables, ["receipt_id", "product_id", "line_status"])
    bag = read_table(spark, tables, "products", ["product_id", "sku"]) \
        .where(F.col("sku") == bag_sku).select("product_id")
    kept = lines.join(bag, "product_id", "left_anti")
    baskets = sold_baskets(kept)
    itemsets = frequent_itemsets(baskets, min_support=ITEMSET_SUPPORT)
    return derive_rules(itemsets, RULE_CONFIDENCE)


def subsets_in_order(items: list, min_size: int, chosen: tuple = ()) -> Iterator[list]:
    """Subsets of ``min_size`` or more of the sorted items, in ascending order."""
    for i, item in enumerate(items):
        if len(chosen) + len(items) - i < min_size:
            return
        subset = (*chosen, item)
        if len(subset) >= min_size:
            yield list(subset)
        yield from subsets_in_order(items[i + 1:], min_size, subset)


def top_k_itemsets(spark: SparkSession, tables: str, k: int = 50, min_size: int = 2) -> DataFrame:
    """The ``k`` itemsets of ``min_size`` or more products bought together most often.

    No threshold is given, so one is searched for: mine at a threshold ``m``;
    if at least ``k`` itemsets of the wanted size reach it, the top ``k`` are
    among them, since every itemset left out has a lower count. Otherwise
    ``m`` is halved and mining repeats, down to two baskets. If still fewer are
    found, the remaining ranks go to itemsets bought once, in ascending order.
    Those are the subsets of single baskets; of each basket, the first ``2 k``
    in this order are enough, since fewer than ``k`` of them are taken already.
    """
    from basketeer.operators.mining import prepare_baskets
    baskets = prepare_baskets(load_sold_baskets(spark, tables))
    n = baskets.count()
    m = max(2, n // 100)
    while True:
        found = frequent_itemsets(baskets, min_count=m).where(F.size("itemset") >= min_size)
        found = found.cache()
        if found.count() >= k or m == 2:
            break
        m = max(2, m // 2)
    if found.count() < k and n:
        @F.pandas_udf(T.ArrayType(baskets.schema["items"].dataType))
        def first_subsets(items: pd.Series) -> pd.Series:
            return pd.Series([list(islice(subsets_in_order(list(x), min_size), 2 * k)) for x in items])

        once = (baskets.select(F.explode(first_subsets("items")).alias("itemset")).distinct()
                .join(found, "itemset", "left_anti").orderBy("itemset").limit(k)
                .select("itemset", F.lit(1).cast("bigint").alias("freq"), F.lit(1 / n).alias("support")))
        found = found.select("itemset", "freq", "support").union(once)
    order = [F.col("freq").desc(), F.col("itemset").asc()]
    return rank_top(found, order, k).select("rank", "itemset", "freq", "support")


# Reference SQL (DuckDB) over the tables registered as views under their names.

ALL_LINE_BASKETS_SQL = """
SELECT receipt_id, list_sort(list_distinct(list(product_id))) AS items
FROM receipt_lines WHERE product_id IS NOT NULL GROUP BY receipt_id
"""

SOLD_BASKETS_WITH_LINES_SQL = """
SELECT receipt_id, list_sort(list_distinct(list(product_id))) AS items,
       count(DISTINCT line_no) AS n_lines
FROM receipt_lines WHERE line_status = 'sold' AND product_id IS NOT NULL
GROUP BY receipt_id
"""

QTY_BY_PRODUCT_SQL = """
SELECT product_id, CAST(sum(qty) AS BIGINT) AS total_qty, count(*) AS n_rows
FROM receipt_lines GROUP BY product_id
"""

BASKET_SIZE_HISTOGRAM_SQL = """
WITH sizes AS (
  SELECT receipt_id, count(DISTINCT product_id) AS k FROM receipt_lines
  WHERE line_status = 'sold' AND product_id IS NOT NULL GROUP BY receipt_id
)
SELECT CAST(k AS INTEGER) AS basket_size, count(*) AS n_baskets,
       count(*) / (SELECT count(*) FROM sizes) AS share
FROM sizes GROUP BY k
"""

SUPPORT_VS_OCCURRENCES_SQL = """
WITH lines AS (
  SELECT DISTINCT receipt_id, line_no, product_id FROM receipt_lines
  WHERE line_status = 'sold' AND product_id IS NOT NULL
), n AS (SELECT count(DISTINCT receipt_id) AS n FROM lines)
SELECT product_id, count(*) AS n_lines, count(DISTINCT receipt_id) AS n_baskets,
       count(DISTINCT receipt_id) / (SELECT n FROM n) AS support,
       count(*) / count(DISTINCT receipt_id) AS lines_per_basket
FROM lines GROUP BY product_id
"""

SOLD_BASKETS_CTE = """
WITH baskets AS (
  SELECT receipt_id, list_sort(list_distinct(list(product_id))) AS items
  FROM receipt_lines WHERE line_status = 'sold' AND product_id IS NOT NULL
  GROUP BY receipt_id
)
"""

BUNDLE_SUPPORT_SQL = SOLD_BASKETS_CTE + """
, bundles AS (
  SELECT bundle_id, list_sort(list_distinct(list(product_id))) AS itemset
  FROM bundle_items WHERE product_id IS NOT NULL GROUP BY bundle_id
), hits AS (
  SELECT b.bundle_id, count(k.receipt_id) AS freq
  FROM bundles b LEFT JOIN baskets k ON list_has_all(k.items, b.itemset)
  GROUP BY b.bundle_id
)
SELECT b.bundle_id, b.itemset, CAST(len(b.itemset) AS INTEGER) AS n_items, h.freq,
       h.freq / (SELECT count(*) FROM baskets) AS support
FROM bundles b JOIN hits h USING (bundle_id)
"""

BUNDLE_PAIR_COUNTS_SQL = SOLD_BASKETS_CTE + """
, pairs AS (
  SELECT DISTINCT a.product_id AS product_a, b.product_id AS product_b
  FROM bundle_items a JOIN bundle_items b
    ON a.bundle_id = b.bundle_id AND a.product_id < b.product_id
), exploded AS (SELECT receipt_id, unnest(items) AS product_id FROM baskets)
SELECT p.product_a, p.product_b, CAST(count(y.receipt_id) AS DOUBLE) AS est_baskets
FROM pairs p
LEFT JOIN exploded x ON x.product_id = p.product_a
LEFT JOIN exploded y ON y.product_id = p.product_b AND y.receipt_id = x.receipt_id
GROUP BY p.product_a, p.product_b
"""


FREQUENT_PRODUCT_ITEMSETS_SQL = itemsets_sql(sold_items() + ",\n" + count_thresholds(50))

PRODUCT_PAIRS_SQL = itemsets_sql(sold_items() + ",\n" + support_thresholds(2, 1000), max_size=2)

RECEIPT_ITEMSETS_SQL = itemsets_sql(sold_items() + ",\n" + support_thresholds(3, 1000))

ITEMSET_LINES_SQL = f"""
SELECT array_to_string(itemset, ' ') || chr(9) || CAST(freq AS VARCHAR) AS line
FROM ({RECEIPT_ITEMSETS_SQL})
"""

CLOSED_ITEMSETS_SQL = f"""
WITH f AS ({RECEIPT_ITEMSETS_SQL})
SELECT z.itemset, z.freq, z.support FROM f z
WHERE NOT EXISTS (SELECT 1 FROM f w WHERE len(w.itemset) = len(z.itemset) + 1
                  AND list_has_all(w.itemset, z.itemset) AND w.freq = z.freq)
"""

MAXIMAL_ITEMSETS_SQL = f"""
WITH f AS ({RECEIPT_ITEMSETS_SQL})
SELECT z.itemset, z.freq, z.support FROM f z
WHERE NOT EXISTS (SELECT 1 FROM f w WHERE len(w.itemset) = len(z.itemset) + 1
                  AND list_has_all(w.itemset, z.itemset))
"""

PRODUCT_RULES_SQL = rules_sql(sold_items() + ",\n" + count_thresholds(50), "0.5")

RECEIPT_RULES_SQL = rules_sql(sold_items() + ",\n" + support_thresholds(3, 1000), "0.2")

TOP_RULES_BY_LIFT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY lift DESC, support DESC, antecedent, consequent)
            AS INTEGER) AS rank, *
FROM ({RECEIPT_RULES_SQL})
ORDER BY rank LIMIT 100
"""

CROSS_SELL_SQL = f"""
WITH r AS ({RECEIPT_RULES_SQL}),
p AS (SELECT antecedent[1] AS p FROM r WHERE len(antecedent) = 1
      GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY confidence DESC, lift DESC, consequent) AS INTEGER)
       AS rank, consequent, freq, confidence, lift
FROM r WHERE antecedent = [(SELECT p FROM p)]
ORDER BY rank LIMIT 10
"""

RULES_WITHOUT_BAG_SQL = rules_sql(
    sold_items("AND product_id NOT IN (SELECT product_id FROM products "
               "WHERE sku = 'HOU-000001')") + ",\n" + support_thresholds(3, 1000), "0.2")

TOP_PAIRS_AND_LARGER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY freq DESC, itemset) AS INTEGER) AS rank,
       itemset, freq, support
FROM ({itemsets_sql(sold_items() + ",\n" + count_thresholds(2))})
WHERE len(itemset) >= 2
ORDER BY rank LIMIT 50
"""


def receipt_itemsets_by_son(spark: SparkSession, tables: str) -> DataFrame:
    """The standard receipt itemsets mined by SON over four hashed chunks."""
    return frequent_itemsets(load_sold_baskets(spark, tables), min_support=ITEMSET_SUPPORT,
                             method="son")


def receipt_itemsets_by_fpgrowth(spark: SparkSession, tables: str) -> DataFrame:
    """The standard receipt itemsets mined by Spark ML's parallel FP-growth."""
    return frequent_itemsets(load_sold_baskets(spark, tables), min_support=ITEMSET_SUPPORT,
                             method="fpgrowth")
