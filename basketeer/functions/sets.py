"""Canonical item sets: sorted, duplicate-free arrays without nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def item_set(col) -> Column:
    """Sort an array ascending and drop repeats and nulls.

    Strings sort in code-point (UTF-8 byte) order, integers numerically. Every
    mining operator works on this form: prefix growth relies on sorted arrays.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.array_sort(F.array_distinct(F.array_compact(c)))
