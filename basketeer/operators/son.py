"""The SON algorithm (Savasere, Omiecinski and Navathe, 1995) in two passes.

Pass one mines every chunk of the baskets on its own, at the support
threshold scaled down by the chunk's share of the baskets; an itemset frequent
anywhere becomes a candidate. An itemset below its scaled threshold in every
chunk is below the global threshold overall, so no frequent itemset is lost.
Pass two counts the candidates over all baskets and keeps the frequent ones.

Chunks are ordinary grouping values (a hash bucket, a store, a month) and are
never gathered onto one worker: both passes are grouped Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketeer.functions.thresholds import ceil_scaled
from basketeer.operators.containment import count_candidates
from basketeer.operators.mining import grouped_frequent_itemsets
from basketeer.session import checkpointed


def _no_null_chunk(chunked: DataFrame, chunk: str) -> DataFrame:
    return chunked.withColumn(chunk, F.when(F.col(chunk).isNull(), F.raise_error(
        F.lit("a basket has a null chunk; it would be lost from every pass")))
        .otherwise(F.col(chunk)))


def chunk_thresholds(chunked: DataFrame, min_count: int, n_baskets: int,
                     chunk: str = "chunk") -> DataFrame:
    """Size, share and scaled-down threshold of each chunk.

    ``local_min_count = ceil(min_count * n_chunk / N)`` in exact integers.
    """
    return (_no_null_chunk(chunked, chunk).groupBy(chunk)
            .agg(F.count(F.lit(1)).alias("n_baskets"))
            .select(chunk, "n_baskets",
                    (F.col("n_baskets") / F.lit(n_baskets)).alias("share"),
                    ceil_scaled("n_baskets", min_count, n_baskets).alias("local_min_count")))


def local_itemsets(chunked: DataFrame, thresholds: DataFrame, chunk: str = "chunk",
                   max_size: int | None = None) -> DataFrame:
    """Pass one: ``(chunk, itemset, freq)`` for itemsets frequent within their chunk."""
    local = grouped_frequent_itemsets(
        _no_null_chunk(chunked, chunk), by=[chunk],
        thresholds=thresholds.select(chunk, F.col("local_min_count").alias("min_count")),
        max_size=max_size)
    return local.select(chunk, "itemset", "freq")


def distinct_candidates(local: DataFrame) -> DataFrame:
    """The union of the chunks' locally frequent itemsets."""
    return local.select("itemset").distinct()


def merge_counts(partials: DataFrame, min_count: int, n_baskets: int) -> DataFrame:
    """Sum per-chunk counts and keep itemsets in at least ``min_count`` baskets."""
    return (partials.groupBy("itemset").agg(F.sum("freq").cast("bigint").alias("freq"))
            .where(F.col("freq") >= min_count)
            .select("itemset", "freq", (F.col("freq") / F.lit(n_baskets)).alias("support")))


def son_itemsets(prepared: DataFrame, min_count: int, n_baskets: int, n_chunks: int = 4,
                 max_size: int | None = None, chunk_col=None) -> DataFrame:
    """Frequent itemsets of canonical baskets by SON over ``n_chunks`` hash chunks.

    ``prepared`` comes from :func:`~basketeer.operators.mining.prepare_baskets`,
    whose stable basket numbers ``_bid`` are hashed into chunks, so a basket
    sits in the same chunk in both passes.
    """
    if chunk_col is None:
        chunk_col = F.pmod(F.xxhash64("_bid"), F.lit(n_chunks)).cast("int")
    chunked = checkpointed(prepared.withColumn("chunk", chunk_col))
    thresholds = chunk_thresholds(chunked, min_count, n_baskets)
    local = local_itemsets(chunked, thresholds, max_size=max_size)
    candidates = distinct_candidates(local)
    counts = count_candidates(chunked, candidates)
    return merge_counts(counts, min_count, n_baskets)
