"""Support counting of given itemsets: a set-containment join done as equi-joins.

Joining baskets to candidates on "candidate is a subset of basket" directly
would compare every basket with every candidate. Instead each basket grows
sorted prefixes one item at a time, and at every length keeps only prefixes
that begin some candidate (a semi-join on the array). A candidate's count is
the number of baskets in which the growth reaches it. Work is proportional to
the candidate prefixes the baskets actually contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketeer.functions.sets import item_set
from basketeer.operators.mining import extend, semi_join
from basketeer.session import checkpointed


def _canonical(candidates: DataFrame, itemset: str) -> DataFrame:
    return checkpointed(candidates.select(item_set(itemset).alias("itemset"))
                        .where(F.size("itemset") > 0).distinct())


def _grow(baskets: DataFrame, cands: DataFrame, keep, items: str):
    """Yield, per candidate length, the ``(*keep, itemset)`` rows of contained candidates."""
    stats = cands.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("itemset")).alias("k")).first()
    n_cands, max_len = stats["n"], stats["k"] or 0
    prefixes = checkpointed(
        cands.select(F.explode(F.sequence(F.lit(1), F.size("itemset"))).alias("_k"), "itemset")
        .select("_k", F.slice("itemset", 1, F.col("_k")).alias("itemset")).distinct())
    per_level = {r["_k"]: r["count"] for r in prefixes.groupBy("_k").count().collect()}
    frontier = (baskets.select(*keep, item_set(items).alias("tail"))
                .where(F.size("tail") > 0)
                .select(*keep, F.array().cast(cands.schema["itemset"].dataType).alias("itemset"),
                        "tail"))
    for level in range(1, max_len + 1):
        level_prefixes = prefixes.where(F.col("_k") == level).select("itemset")
        ext = checkpointed(semi_join(extend(frontier, keep), level_prefixes, ["itemset"],
                                     per_level.get(level, 0)))
        yield semi_join(ext, cands.where(F.size("itemset") == level), ["itemset"], n_cands) \
            .select(*keep, "itemset")
        frontier = ext.where(F.size("tail") > 0)


def match_candidates(baskets: DataFrame, candidates: DataFrame, keep,
                     items: str = "items", itemset: str = "itemset") -> DataFrame:
    """``(*keep, itemset)`` for every basket and every candidate it contains."""
    keep = [keep] if isinstance(keep, str) else list(keep)
    cands = _canonical(candidates, itemset)
    out = None
    for hits in _grow(baskets, cands, keep, items):
        out = hits if out is None else out.unionByName(hits)
    if out is None:
        out = baskets.select(*keep, F.lit(None).cast(cands.schema["itemset"].dataType)
                             .alias("itemset")).limit(0)
    return out


def count_candidates(baskets: DataFrame, candidates: DataFrame, by=(),
                     items: str = "items", itemset: str = "itemset") -> DataFrame:
    """Baskets containing each candidate: ``(*by, itemset, freq)``.

    Candidates are canonicalised (sorted, deduplicated, empty ones dropped)
    and baskets too, so item order and repeats never matter. With ``by=()``
    every candidate gets a row, ``freq = 0`` if no basket holds it; with
    ``by`` set, only non-zero counts of each group are returned.
    """
    by = [by] if isinstance(by, str) else list(by)
    cands = _canonical(candidates, itemset)
    hits = None
    for level_hits in _grow(baskets, cands, by, items):
        counted = level_hits.groupBy(*by, "itemset").agg(F.count(F.lit(1)).alias("freq"))
        hits = counted if hits is None else hits.unionByName(counted)
    if hits is None:
        hits = baskets.select(*by, F.lit(None).cast(cands.schema["itemset"].dataType)
                              .alias("itemset"), F.lit(0).cast("bigint").alias("freq")).limit(0)
    if by:
        return hits
    return (cands.join(hits, "itemset", "left")
            .select("itemset", F.coalesce("freq", F.lit(0).cast("bigint")).alias("freq")))
