"""Token counting: the coded job's map, combine, reduce and sorted output.

``word_count`` plans as scan, generate, partial hash aggregate, exchange and
final hash aggregate: the map-side partial sum is Spark's own combiner, so a
hot token costs one row per task before the shuffle, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketeer.functions.text import tokens


def tokenize(df: DataFrame, col: str | Column = "line", keep=(), with_pos: bool = False,
             token: str = "token") -> DataFrame:
    """One row per token occurrence, with the ``keep`` columns of its row.

    With ``with_pos`` a 0-based ``pos`` column gives the token's index in its
    row. Null or blank text yields no rows.
    """
    arr = tokens(col)
    keep = [F.col(k) for k in keep]
    if with_pos:
        return df.select(*keep, F.posexplode(arr).alias("pos", token))
    return df.select(*keep, F.explode(arr).alias(token))


def sum_by_key(df: DataFrame, keys, value: str, out: str = "total",
               count: str | None = None) -> DataFrame:
    """Grouped 64-bit sum of ``value`` (null keys form a group of their own).

    With ``count`` set, also counts the rows of each group under that name.
    """
    aggs = [F.sum(F.col(value).cast("bigint")).alias(out)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.groupBy(*([keys] if isinstance(keys, str) else keys)).agg(*aggs)


def count_tokens(tokens_df: DataFrame, token: str = "token", by=()) -> DataFrame:
    """Occurrences of each distinct token (per ``by`` group): ``freq bigint``."""
    return tokens_df.groupBy(*by, token).agg(F.count(F.lit(1)).alias("freq"))


def word_count(df: DataFrame, col: str | Column = "line", by=()) -> DataFrame:
    """Occurrences of every distinct token of a text column, in no order."""
    return count_tokens(tokenize(df, col, keep=by), by=by)


def sort_by_key(df: DataFrame, key: str = "token") -> DataFrame:
    """Global ascending order of ``key``; strings compare by UTF-8 bytes.

    The sort range-partitions the rows, so the order holds across output files
    and no single task has to hold the whole result.
    """
    return df.orderBy(F.col(key).asc())
