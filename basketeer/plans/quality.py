"""Cleaning the feeds before they become baskets.

Till lines arrive more than once and out of order; some cannot enter baskets
at all. Products reuse SKUs, export files carry unknown tokens, and reviews
get reposted. Each check here is a grouped aggregate or an equi-join, keyed
so that a hot key is absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketeer.functions.text import strip_bom, tokens
from basketeer.plans.receipts import LINE_COLUMNS, receipt_lines, sold
from basketeer.session import scratch_path
from basketeer.sources.results import write_parquet
from basketeer.sources.tables import read_table

LINE_KEY = ["receipt_id", "line_no"]


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(receipt_id, line_no)``: the copy that arrived first.

    A grouped minimum over ``(received_at, other columns)`` picks the first
    arrival; copies with equal arrival times are identical, so ties are moot.
    Applying it twice changes nothing, and arrival order does not matter.
    """
    rest = [c for c in LINE_COLUMNS if c not in LINE_KEY and c != "received_at"]
    first = F.min(F.struct("received_at", *rest)).alias("_first")
    return (lines.groupBy(*LINE_KEY).agg(first)
            .select(*LINE_KEY, *[F.col(f"_first.{c}").alias(c) for c in rest],
                    F.col("_first.received_at").alias("received_at"))
            .select(*LINE_COLUMNS))


def dedupe_receipt_lines(spark: SparkSession, tables: str, out: str | None = None,
                         mode: str = "errorifexists") -> DataFrame:
    """Write the deduplicated till lines as a Parquet table and return it."""
    path = out if out is not None else scratch_path(spark, "receipt_lines_dedup")
    write_parquet(dedupe_lines(receipt_lines(spark, tables, LINE_COLUMNS)), path, mode)
    return spark.read.parquet(path)


def classify_lines(lines: DataFrame, products: DataFrame, receipts: DataFrame) -> DataFrame:
    """Deduplicated lines with ``reason``: the first failed check, or null if clean."""
    known = products.select("product_id", F.lit(True).alias("_known")).distinct()
    headed = receipts.select("receipt_id", F.lit(True).alias("_header")).distinct()
    checked = (dedupe_lines(lines).join(known, "product_id", "left")
               .join(headed, "receipt_id", "left"))
    reason = (F.when(F.col("product_id").isNull(), "no_product")
              .when(F.col("_known").isNull(), "unknown_product")
              .when(F.col("_header").isNull(), "no_header")
              .when(F.col("qty") <= 0, "bad_qty"))
    return checked.withColumn("reason", reason).select(*LINE_COLUMNS, "reason")


def quarantine_receipt_lines(spark: SparkSession, tables: str, clean_out: str | None = None,
                             quarantine_out: str | None = None,
                             mode: str = "errorifexists") -> DataFrame:
    """Split deduplicated lines into a clean table and a quarantine with reasons.

    Returns the quarantine table: ``receipt_id, line_no, reason``.
    """
    clean_path = clean_out or scratch_path(spark, "receipt_lines_clean")
    bad_path = quarantine_out or scratch_path(spark, "receipt_lines_quarantine")
    classified = classify_lines(
        receipt_lines(spark, tables, LINE_COLUMNS),
        read_table(spark, tables, "products", ["product_id"]),
        read_table(spark, tables, "receipts", ["receipt_id"])).cache()
    write_parquet(classified.where(F.col("reason").isNull()).drop("reason"), clean_path, mode)
    write_parquet(classified.where(F.col("reason").isNotNull())
                  .select("receipt_id", "line_no", "reason"), bad_path, mode)
    classified.unpersist()
    return spark.read.parquet(bad_path)


def sku_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """SKUs held by two or more products, with those product ids."""
    products = read_table(spark, tables, "products", ["sku", "product_id"])
    return (products.groupBy("sku")
            .agg(F.array_sort(F.collect_set("product_id")).alias("product_ids"))
            .select("sku", F.size("product_ids").cast("bigint").alias("n_products"),
                    "product_ids")
            .where(F.col("n_products") >= 2))


def review_reposts(spark: SparkSession, tables: str) -> DataFrame:
    """Each reposted review linked to its original (earliest, then smallest id).

    The original of each group is a grouped minimum, so a review reposted
    thousands of times costs one partial-aggregate row per task.
    """
    reviews = read_table(spark, tables, "product_reviews",
                         ["review_id", "product_id", "member_id", "body", "posted_at"])
    keys = ["product_id", "member_id", "body"]
    eligible = reviews.where(F.col("member_id").isNotNull() & F.col("body").isNotNull()
                             & (F.col("body") != ""))
    originals = eligible.groupBy(*keys).agg(
        F.min(F.struct("posted_at", "review_id")).getField("review_id").alias("original_id"))
    return (eligible.join(originals, keys)
            .where(F.col("review_id") != F.col("original_id"))
            .select("review_id", "original_id"))


def _token_rows(spark: SparkSession, tables: str) -> DataFrame:
    """``(token, n_occurrences, n_lines)`` over basket text rows."""
    rows = read_table(spark, tables, "basket_lines", ["line"]).select(
        tokens(strip_bom("line")).alias("t"))
    occ = rows.select("t", F.posexplode("t").alias("pos", "token"))
    first = (F.array_position("t", F.col("token")) == F.col("pos") + 1).cast("int")
    return occ.groupBy("token").agg(F.count(F.lit(1)).alias("n_occurrences"),
                                    F.sum(first).cast("bigint").alias("n_lines"))


def unknown_sku_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of the basket exports that match no product SKU exactly."""
    skus = read_table(spark, tables, "products", ["sku"]).select(F.col("sku").alias("token"))
    return _token_rows(spark, tables).join(skus, "token", "left_anti")


def text_vs_till_support(spark: SparkSession, tables: str, min_support: float = 0.01) -> DataFrame:
    """Per SKU, its basket support in the text exports and in till receipts."""
    products = read_table(spark, tables, "products", ["product_id", "sku"])
    skus = products.select(F.col("sku").alias("token")).distinct()
    text_rows = read_table(spark, tables, "basket_lines", ["line"]).select(
        tokens(strip_bom("line")).alias("t"))
    text_rows = text_rows.where(F.size("t") > 0).cache()
    n_text = text_rows.count()
    text = (text_rows.select(F.explode(F.array_distinct("t")).alias("token"))
            .join(skus, "token", "left_semi").groupBy("token").count()
            .select(F.col("token").alias("sku"),
                    (F.col("count") / F.lit(max(n_text, 1))).alias("text_support")))
    lines = sold(receipt_lines(spark, tables, ["receipt_id", "product_id", "line_status"]))
    n_till = lines.select("receipt_id").distinct().count()
    till = (lines.join(products, "product_id").select("receipt_id", "sku").distinct()
            .groupBy("sku").count()
            .select("sku", (F.col("count") / F.lit(max(n_till, 1))).alias("till_support")))
    return (text.join(till, "sku", "full_outer")
            .select("sku", F.coalesce("text_support", F.lit(0.0)).alias("text_support"),
                    F.coalesce("till_support", F.lit(0.0)).alias("till_support"))
            .where((F.col("text_support") >= min_support) | (F.col("till_support") >= min_support)))


# Reference SQL (DuckDB) over the tables registered as views under their names.

FIRST_ARRIVALS_SQL = """
SELECT receipt_id, line_no, product_id, qty, unit_price, line_status, scanned_at, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY received_at) AS rn
      FROM receipt_lines)
WHERE rn = 1
"""

QUARANTINE_REASONS_SQL = """
WITH lines AS (""" + FIRST_ARRIVALS_SQL + """)
SELECT receipt_id, line_no, reason FROM (
  SELECT l.receipt_id, l.line_no,
         CASE WHEN l.product_id IS NULL THEN 'no_product'
              WHEN l.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
              WHEN l.receipt_id NOT IN (SELECT receipt_id FROM receipts) THEN 'no_header'
              WHEN l.qty <= 0 THEN 'bad_qty' END AS reason
  FROM lines l)
WHERE reason IS NOT NULL
"""

SHARED_SKUS_SQL = """
SELECT sku, count(DISTINCT product_id) AS n_products,
       list_sort(list_distinct(list(product_id))) AS product_ids
FROM products GROUP BY sku HAVING count(DISTINCT product_id) >= 2
"""

REPOST_LINKS_SQL = """
WITH eligible AS (
  SELECT * FROM product_reviews
  WHERE member_id IS NOT NULL AND body IS NOT NULL AND body <> ''
), ranked AS (
  SELECT review_id,
         first_value(review_id) OVER (PARTITION BY product_id, member_id, body
                                      ORDER BY posted_at, review_id) AS original_id
  FROM eligible
)
SELECT review_id, original_id FROM ranked WHERE review_id <> original_id
"""

UNKNOWN_TOKENS_SQL = r"""
WITH rows AS (
  SELECT row_number() OVER () AS rid,
         regexp_extract_all(regexp_replace(line, '^\x{FEFF}', ''), '[^ \t\n\r\f]+') AS toks
  FROM basket_lines
), occ AS (SELECT rid, unnest(toks) AS token FROM rows)
SELECT token, count(*) AS n_occurrences, count(DISTINCT rid) AS n_lines
FROM occ WHERE token NOT IN (SELECT sku FROM products)
GROUP BY token
"""

TEXT_AND_TILL_SUPPORT_SQL = r"""
WITH text_rows AS (
  SELECT row_number() OVER () AS rid,
         regexp_extract_all(regexp_replace(line, '^\x{FEFF}', ''), '[^ \t\n\r\f]+') AS toks
  FROM basket_lines
), text_baskets AS (SELECT * FROM text_rows WHERE len(toks) > 0),
text AS (
  SELECT token AS sku, count(DISTINCT rid) / (SELECT count(*) FROM text_baskets) AS text_support
  FROM (SELECT rid, unnest(toks) AS token FROM text_baskets)
  WHERE token IN (SELECT sku FROM products) GROUP BY token
), sold AS (
  SELECT receipt_id, product_id FROM receipt_lines
  WHERE line_status = 'sold' AND product_id IS NOT NULL
), till AS (
  SELECT p.sku, count(DISTINCT s.receipt_id) / (SELECT count(DISTINCT receipt_id) FROM sold)
         AS till_support
  FROM sold s JOIN products p USING (product_id) GROUP BY p.sku
)
SELECT coalesce(text.sku, till.sku) AS sku, coalesce(text_support, 0.0) AS text_support,
       coalesce(till_support, 0.0) AS till_support
FROM text FULL OUTER JOIN till ON text.sku = till.sku
WHERE coalesce(text_support, 0.0) >= 0.01 OR coalesce(till_support, 0.0) >= 0.01
"""
