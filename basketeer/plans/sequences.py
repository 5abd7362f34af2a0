"""Two-step purchase sequences of loyalty members across visits.

A member supports ``(a, b)`` if some visit holds ``a`` and a strictly later
visit holds ``b``. That holds exactly when the member's first visit with
``a`` comes before their last visit with ``b``, so each (member, product)
needs only its first and last visit: two partial aggregates, no per-member
sort, and a very frequent member costs one row per product, not per visit.
Products below the member threshold on either side are dropped before the
per-member pairing, as in Apriori.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketeer.functions.thresholds import count_threshold
from basketeer.plans.receipts import load_sold_baskets
from basketeer.sources.tables import read_table


def sequential_product_pairs(spark: SparkSession, tables: str, min_support=0.01) -> DataFrame:
    """Patterns ``(first_product, next_product)`` supported by enough members."""
    headers = read_table(spark, tables, "receipts", ["receipt_id", "member_id", "opened_at"]) \
        .where(F.col("member_id").isNotNull())
    visits = (load_sold_baskets(spark, tables).join(headers, "receipt_id", "inner")
              .select("member_id", F.struct("opened_at", "receipt_id").alias("visit"), "items"))
    per_product = (visits.select("member_id", "visit", F.explode("items").alias("product_id"))
                   .groupBy("member_id", "product_id")
                   .agg(F.min("visit").alias("first"), F.max("visit").alias("last"))).cache()
    span = per_product.groupBy("member_id").agg(F.min("first").alias("m_first"),
                                                F.max("last").alias("m_last"))
    n_members = span.count()
    if n_members == 0:
        return spark.createDataFrame(
            [], "first_product bigint, next_product bigint, n_members bigint, support double")
    threshold = count_threshold(n_members, min_support=min_support)
    spanned = per_product.join(span, "member_id")
    # a product can start a pattern only if a later visit follows its first one,
    # and end one only if an earlier visit precedes its last one
    starts = spanned.where(F.col("first") < F.col("m_last"))
    ends = spanned.where(F.col("last") > F.col("m_first"))
    ok_a = starts.groupBy("product_id").count().where(F.col("count") >= threshold) \
        .select(F.col("product_id").alias("first_product"))
    ok_b = ends.groupBy("product_id").count().where(F.col("count") >= threshold) \
        .select(F.col("product_id").alias("next_product"))
    a = starts.select("member_id", F.col("product_id").alias("first_product"), "first") \
        .join(ok_a, "first_product", "left_semi")
    b = ends.select("member_id", F.col("product_id").alias("next_product"), "last") \
        .join(ok_b, "next_product", "left_semi")
    return (a.join(b, "member_id").where(F.col("first") < F.col("last"))
            .groupBy("first_product", "next_product").agg(F.count(F.lit(1)).alias("n_members"))
            .where(F.col("n_members") >= threshold)
            .withColumn("support", F.col("n_members") / F.lit(n_members)))


# Reference SQL (DuckDB) over the tables registered as views under their names.

SEQUENTIAL_PAIRS_SQL = """
WITH b AS (
  SELECT DISTINCT l.receipt_id, l.product_id, r.member_id, r.opened_at
  FROM receipt_lines l JOIN receipts r USING (receipt_id)
  WHERE l.line_status = 'sold' AND l.product_id IS NOT NULL AND r.member_id IS NOT NULL
), v AS (
  SELECT *, dense_rank() OVER (PARTITION BY member_id ORDER BY opened_at, receipt_id) AS visit
  FROM b
), mp AS (
  SELECT member_id, product_id, min(visit) AS first, max(visit) AS last FROM v GROUP BY 1, 2
), m AS (SELECT count(DISTINCT member_id) AS m FROM b),
pairs AS (
  SELECT x.product_id AS a, y.product_id AS b, count(*) AS n
  FROM mp x JOIN mp y ON x.member_id = y.member_id AND x.first < y.last GROUP BY 1, 2
)
SELECT a AS first_product, b AS next_product, n AS n_members, n / m AS support
FROM pairs, m WHERE n >= (m + 99) // 100
"""
