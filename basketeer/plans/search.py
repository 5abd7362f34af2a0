"""A search index over product reviews: which reviews hold a word, and where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketeer.functions.text import tokens
from basketeer.operators.mining import semi_join
from basketeer.session import checkpointed, scratch_path
from basketeer.sources.tables import read_table
from basketeer.sources.text import _check_mode


def postings(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``token, <id_col>, positions, n_texts``: the places of each token in each text, counted from 1."""
    words = texts.select(id_col, tokens(text_col).alias("words"))
    # counted from the distinct words of each text, so a frequent word is one partial row per task
    vocabulary = checkpointed(words.select(F.explode(F.array_distinct("words")).alias("token"))
                              .groupBy("token").agg(F.count("*").alias("n_texts")))
    placed = words.select(id_col, F.posexplode("words").alias("place", "token")).groupBy("token", id_col) \
        .agg(F.array_sort(F.collect_list((F.col("place") + 1).cast("int"))).alias("positions"))
    return semi_join(placed, vocabulary, ["token"], vocabulary.count(), how="inner")


def review_search_index_job(spark: SparkSession, tables: str, out: str | None = None,
                            mode: str = "errorifexists") -> DataFrame:
    """Write the index in the order of its tokens and return it.

    Files hold ranges of tokens, and rows are sorted within them. A look-up (see :func:`reviews_with`)
    therefore skips all files and row groups whose range does not include its token. Frequent tokens are
    spread over several files by ``review_id``.
    """
    path = out if out is not None else scratch_path(spark, "review_index")
    index = postings(read_table(spark, tables, "product_reviews", ["review_id", "body"]), "review_id", "body")
    index.withColumnRenamed("n_texts", "n_reviews").select("token", "review_id", "positions", "n_reviews") \
        .repartitionByRange("token", "review_id").sortWithinPartitions("token", "review_id") \
        .write.mode(_check_mode(mode)).option("parquet.block.size", 16 << 20).parquet(path)
    return spark.read.parquet(path)


def reviews_with(index: DataFrame, token: str) -> DataFrame:
    """The reviews that hold a token."""
    return index.where(F.col("token") == token)


# Reference SQL (DuckDB) over the tables registered as views under their names.
REVIEW_INDEX_SQL = r"""
WITH words AS (
  SELECT review_id, regexp_extract_all(body, '[^ \t\n\r\f]+') AS words FROM product_reviews WHERE body IS NOT NULL
), placed AS (
  SELECT review_id, unnest(words) AS token, unnest(range(1, len(words) + 1))::INTEGER AS place FROM words
), postings AS (SELECT token, review_id, list(place ORDER BY place) AS positions FROM placed GROUP BY ALL)
SELECT token, review_id, positions, count(*) OVER (PARTITION BY token) AS n_reviews FROM postings
"""
