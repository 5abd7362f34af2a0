"""Greedy maximum coverage: a few items that reach as many groups as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketeer.session import checkpointed


def greedy_cover(groups: DataFrame, k: int, items: str = "items") -> DataFrame:
    """Choose up to ``k`` items, each the one in most groups that hold none chosen before.

    ``groups`` has one row per group with the array of its distinct items. Ties go to the smaller
    item; the choice ends early when no item adds a group. Returns ``rank, item, new_groups, reach``,
    where ``reach`` is the share of the groups with any item that are covered so far. Each choice is
    one scan of the groups and a count that is summed up before it is shuffled; only the winner
    comes back.
    """
    groups = checkpointed(groups.select(F.col(items).alias("items")).where(F.size("items") > 0))
    total, kind, covered, rows = groups.count(), groups.schema["items"].dataType, 0, []
    while len(rows) < k:
        chosen = F.array(*[F.lit(row[1]) for row in rows]).cast(kind)
        best = groups.where(~F.arrays_overlap("items", chosen)).select(F.explode("items").alias("item")) \
            .where("item IS NOT NULL").groupBy("item").count().orderBy(F.desc("count"), "item").first()
        if best is None:
            break
        covered += best["count"]
        rows.append((len(rows) + 1, best["item"], best["count"], covered / total))
    return groups.sparkSession.createDataFrame(
        rows, f"rank int, item {kind.elementType.simpleString()}, new_groups long, reach double")
