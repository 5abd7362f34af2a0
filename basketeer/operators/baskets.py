"""Building baskets: one sorted, duplicate-free item array per transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketeer.functions.sets import item_set
from basketeer.functions.text import strip_bom, tokens


def to_baskets(df: DataFrame, id_cols, item_col: str, basket_id: str = "basket_id") -> DataFrame:
    """Group table rows into baskets ``(basket_id, items)``.

    Null items and rows with a null id are dropped, and baskets left empty
    vanish. Several id columns are packed into one struct ``basket_id``.
    """
    id_cols = [id_cols] if isinstance(id_cols, str) else list(id_cols)
    rows = df.where(F.col(item_col).isNotNull())
    for c in id_cols:
        rows = rows.where(F.col(c).isNotNull())
    key = F.col(id_cols[0]) if len(id_cols) == 1 else F.struct(*id_cols)
    return (rows.groupBy(key.alias(basket_id))
            .agg(F.array_sort(F.collect_set(item_col)).alias("items")))


def text_baskets(df: DataFrame, line: str = "line", keep=(),
                 strip_marks: bool = True) -> DataFrame:
    """Each text line is a basket of its distinct tokens, sorted by code point.

    One leading byte-order mark is removed from each line first; turn
    ``strip_marks`` off for lines read from files, where the scan has already
    removed a file's mark and any other is part of a token. Blank lines give no basket;
    identical lines stay separate baskets. This is a narrow projection: no
    shuffle, whatever the size of the input.
    """
    items = item_set(tokens(strip_bom(line) if strip_marks else line))
    return (df.select(*keep, items.alias("items"))
            .where(F.size("items") > 0))


def clean_baskets(df: DataFrame, items: str = "items") -> DataFrame:
    """Canonicalise caller-supplied baskets and drop null or empty ones."""
    return (df.withColumn(items, item_set(items))
            .where(F.col(items).isNotNull() & (F.size(items) > 0)))
