"""Estimates with stated error bounds, built to stay cheap at any scale.

Where an exact answer costs no more than a sketch in Spark (a partially
aggregated count), the exact answer is returned: it meets every error bound.
Distinct counting uses HyperLogLog++, quantiles use Greenwald-Khanna
summaries, and sampled mining follows Toivonen (1996): mine a hashed sample
at a lowered threshold, then count the candidates exactly over all baskets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketeer.functions.text import tokens
from basketeer.operators.condensed import rank_top
from basketeer.operators.containment import count_candidates
from basketeer.operators.mining import frequent_itemsets, prepare_baskets
from basketeer.operators.text import count_tokens, tokenize
from basketeer.plans.mining_sql import itemsets_sql, sold_items, support_thresholds
from basketeer.plans.receipts import load_sold_baskets, receipt_lines, sold
from basketeer.session import checkpointed
from basketeer.sources.tables import read_table


def _review_tokens(spark: SparkSession, tables: str) -> DataFrame:
    bodies = read_table(spark, tables, "product_reviews", ["body"])
    return tokenize(bodies.where(F.col("body").isNotNull()), "body")


def approx_distinct_tokens(spark: SparkSession, tables: str, rsd: float = 0.005) -> DataFrame:
    """Distinct tokens of all review bodies by HyperLogLog++ (0.5% standard error)."""
    return _review_tokens(spark, tables).agg(
        F.approx_count_distinct("token", rsd=rsd).cast("double").alias("n_distinct"))


def approx_top_tokens(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent review tokens, counted exactly then ranked by a top-k."""
    counts = count_tokens(_review_tokens(spark, tables))
    top = rank_top(counts, [F.col("freq").desc(), F.col("token").asc()], k)
    return top.select("token", F.col("freq").cast("double").alias("est_freq"))


# Lines to count for the shares of products. Among so many, a share is off by 0.001 once in
# 100,000 times at most, and one near 1% by 0.0005 practically never.
COUNTED_LINES = 4_000_000


def approx_heavy_products(spark: SparkSession, tables: str, min_share: float = 0.01,
                          counted_lines: int = COUNTED_LINES) -> DataFrame:
    """Products on about ``min_share`` or more of the sold lines, repeated deliveries once.

    Lines are chosen by a hash of their key, so all copies of a line are in or out together and
    only about ``counted_lines`` keys are told apart, however large the feed. A smaller feed is
    counted whole. In a sample, products down to 5% below ``min_share`` are returned, so that
    none above it is missed.
    """
    lines = receipt_lines(spark, tables, ["receipt_id", "line_no", "product_id", "line_status"])
    part = counted_lines / max(lines.count(), 1)  # the number of rows stands in the footers
    chosen = sold(lines)
    if part < 1:
        chosen = chosen.where(F.pmod(F.xxhash64("receipt_id", "line_no"), F.lit(1 << 30)) < int(part * (1 << 30)))
        min_share *= 0.95
    per_product = checkpointed(chosen.select("receipt_id", "line_no", "product_id").distinct()
                               .groupBy("product_id").agg(F.count("*").alias("n")))
    total = per_product.agg(F.sum("n")).first()[0] or 1
    return per_product.select("product_id", (F.col("n") / F.lit(total)).alias("est_share")).where(F.col("est_share") >= min_share)


def approx_basket_size_quantiles(spark: SparkSession, tables: str,
                                 quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Basket-size quantiles with rank error at most ``1 / accuracy`` of the baskets."""
    sizes = load_sold_baskets(spark, tables).select(F.size("items").alias("s"))
    qs = [float(q) for q in quantiles]
    approx = sizes.agg(F.percentile_approx("s", qs, accuracy).alias("v"))
    return approx.select(F.posexplode("v").alias("_i", "basket_size")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("basket_size").cast("int"))


def sample_size(epsilon: float, min_support: float, delta: float = 0.01,
                n_itemsets: int = 1_000_000) -> int:
    """Baskets to sample so that no itemset at ``min_support + epsilon`` is missed.

    Bernstein's inequality for a sample mean with variance at most ``p``:
    ``P(miss) <= exp(-n e^2 / (2 (p + e/3)))``, union-bounded over up to
    ``n_itemsets`` itemsets and solved for ``n``.
    """
    p = min_support + epsilon
    return math.ceil(math.log(n_itemsets / delta) * 2 * (p + epsilon / 3) / epsilon ** 2)


def sampled_itemsets(spark: SparkSession, tables: str, min_support: float = 0.005,
                     tolerance: float = 0.001, seed: int = 17) -> DataFrame:
    """Frequent itemsets from a basket sample, with supports verified on all baskets.

    The sample is a hash of ``receipt_id`` (stable across task retries). It is
    mined at ``min_support - tolerance / 2``; the resulting candidates are then
    counted exactly over every basket, so ``est_support`` is exact and no
    returned itemset is below ``min_support``. An itemset at
    ``min_support + tolerance`` is missed with probability below 1%.
    """
    baskets = prepare_baskets(load_sold_baskets(spark, tables).select("receipt_id", "items"),
                              by=["receipt_id"])
    n = baskets.count()
    if n == 0:
        return spark.createDataFrame([], "itemset array<bigint>, est_support double")
    lowered = min_support - tolerance / 2
    wanted = sample_size(tolerance / 2, lowered)
    buckets = 1 << 30
    cut = int(buckets * min(1.0, wanted / n))
    sample = baskets.where(F.pmod(F.xxhash64("receipt_id", F.lit(seed)), F.lit(buckets)) < cut)
    candidates = frequent_itemsets(sample, min_support=lowered).select("itemset")
    counts = count_candidates(baskets, candidates)
    return (counts.withColumn("est_support", F.col("freq") / F.lit(n))
            .where(F.col("est_support") >= min_support).select("itemset", "est_support"))


def review_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Exact token counts of review bodies (the reference for the estimates)."""
    return count_tokens(_review_tokens(spark, tables))


__all__ = ["approx_distinct_tokens", "approx_top_tokens", "approx_heavy_products",
           "approx_basket_size_quantiles", "sampled_itemsets", "sample_size", "tokens"]


# Reference SQL (DuckDB) over the tables registered as views under their names.
# Both estimates here are exact counts, so SQL states their results exactly.

HEAVY_PRODUCTS_SQL = """
WITH lines AS (
  SELECT DISTINCT receipt_id, line_no, product_id FROM receipt_lines
  WHERE line_status = 'sold' AND product_id IS NOT NULL
)
SELECT product_id, count(*) / (SELECT count(*) FROM lines) AS est_share
FROM lines GROUP BY product_id
HAVING count(*) / (SELECT count(*) FROM lines) >= 0.01
"""

TOP_REVIEW_TOKENS_SQL = r"""
SELECT token, CAST(count(*) AS DOUBLE) AS est_freq
FROM (SELECT unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS token
      FROM product_reviews WHERE body IS NOT NULL)
GROUP BY token ORDER BY count(*) DESC, token LIMIT 100
"""

# With fewer baskets than the sample needs, the whole table is the sample and
# the result is exact: the itemsets at 0.5% support.
SAMPLED_ITEMSETS_SQL = (
    "SELECT itemset, support AS est_support FROM ("
    + itemsets_sql(sold_items() + ",\n" + support_thresholds(5, 1000)) + ")")
