"""The SON stages over receipt baskets, each one inspectable on its own.

Baskets are split into four chunks by ``receipt_id mod 4``, the support
threshold is 1% of all baskets, and each chunk's share of it is
``ceil(min_count * n_chunk / N)``. These functions expose every stage so a
team can check where candidates come from and what the second pass adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketeer.plans.mining_sql import frequent_itemsets_ctes
from basketeer.functions.thresholds import count_threshold
from basketeer.operators import son
from basketeer.operators.containment import count_candidates
from basketeer.operators.mining import prepare_baskets
from basketeer.plans.receipts import load_sold_baskets
from basketeer.session import checkpointed

SON_SUPPORT = 0.01
N_CHUNKS = 4


class _Stages:
    def __init__(self, spark: SparkSession, tables: str, min_support=SON_SUPPORT,
                 n_chunks: int = N_CHUNKS):
        baskets = load_sold_baskets(spark, tables)
        self.chunked = prepare_baskets(
            baskets.withColumn("chunk", F.pmod("receipt_id", F.lit(n_chunks)).cast("int")),
            by=["chunk"])
        self.n = self.chunked.count()
        self.min_count = count_threshold(self.n, min_support=min_support)

    def thresholds(self) -> DataFrame:
        return son.chunk_thresholds(self.chunked, self.min_count, max(self.n, 1))

    def local(self) -> DataFrame:
        return son.local_itemsets(self.chunked, checkpointed(self.thresholds()))

    def candidates(self) -> DataFrame:
        return son.distinct_candidates(self.local())

    def partials(self) -> DataFrame:
        return count_candidates(self.chunked, checkpointed(self.candidates()), by=["chunk"])


def chunk_thresholds(spark: SparkSession, tables: str) -> DataFrame:
    """Per chunk: baskets, share of all baskets and scaled-down threshold."""
    return _Stages(spark, tables).thresholds()


def local_itemsets(spark: SparkSession, tables: str) -> DataFrame:
    """Pass one: itemsets frequent within their own chunk."""
    return _Stages(spark, tables).local()


def distinct_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """The union of all chunks' locally frequent itemsets."""
    return _Stages(spark, tables).candidates()


def count_candidates_by_chunk(spark: SparkSession, tables: str) -> DataFrame:
    """Pass two: every candidate counted in every chunk's baskets."""
    return _Stages(spark, tables).partials()


def merged_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Summed per-chunk counts of the candidates that are frequent overall."""
    stages = _Stages(spark, tables)
    return son.merge_counts(stages.partials(), stages.min_count, max(stages.n, 1))


# Reference SQL (DuckDB) over the tables registered as views under their names.

CHUNK_THRESHOLDS_SQL = """
WITH baskets AS (
  SELECT DISTINCT receipt_id FROM receipt_lines
  WHERE line_status = 'sold' AND product_id IS NOT NULL
), totals AS (
  SELECT count(*) AS n, CAST(ceil(count(*) / 100) AS BIGINT) AS min_count FROM baskets
), chunks AS (
  SELECT CAST(receipt_id % 4 AS INTEGER) AS chunk, count(*) AS n_baskets FROM baskets GROUP BY 1
)
SELECT chunk, n_baskets, n_baskets / n AS share,
       CAST((min_count * n_baskets + n - 1) // n AS BIGINT) AS local_min_count
FROM chunks, totals
"""


_CHUNK_INPUTS = """items AS (
  SELECT DISTINCT CAST(receipt_id % 4 AS INTEGER) AS g, receipt_id AS basket_id,
         product_id AS item
  FROM receipt_lines WHERE line_status = 'sold' AND product_id IS NOT NULL
), overall AS (
  SELECT count(DISTINCT basket_id) AS n_all, (count(DISTINCT basket_id) + 99) // 100 AS m
  FROM items
), thresholds AS (
  SELECT g, count(DISTINCT basket_id) AS n,
         (max(m) * count(DISTINCT basket_id) + max(n_all) - 1) // max(n_all) AS min_count
  FROM items, overall GROUP BY g
)"""

LOCAL_ITEMSETS_SQL = (f"WITH {_CHUNK_INPUTS},\n{frequent_itemsets_ctes()}\n"
                      "SELECT g AS chunk, itemset, freq FROM fi")

DISTINCT_CANDIDATES_SQL = (f"WITH {_CHUNK_INPUTS},\n{frequent_itemsets_ctes()}\n"
                           "SELECT DISTINCT itemset FROM fi")

CANDIDATE_COUNTS_BY_CHUNK_SQL = f"""
WITH {_CHUNK_INPUTS},
{frequent_itemsets_ctes()},
candidates AS (SELECT DISTINCT itemset FROM fi),
baskets AS (SELECT g, basket_id, list(item) AS items FROM items GROUP BY g, basket_id)
SELECT b.g AS chunk, c.itemset, count(*) AS freq
FROM candidates c JOIN baskets b ON list_has_all(b.items, c.itemset)
GROUP BY b.g, c.itemset
"""

MERGED_COUNTS_SQL = f"""
WITH {_CHUNK_INPUTS},
{frequent_itemsets_ctes()},
candidates AS (SELECT DISTINCT itemset FROM fi),
baskets AS (SELECT basket_id, list(item) AS items FROM items GROUP BY basket_id),
counts AS (SELECT c.itemset, count(*) AS freq
           FROM candidates c JOIN baskets b ON list_has_all(b.items, c.itemset)
           GROUP BY c.itemset)
SELECT itemset, freq, freq / (SELECT n_all FROM overall) AS support FROM counts
WHERE freq >= (SELECT m FROM overall)
"""
