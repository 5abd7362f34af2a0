"""Turns of conversations, brought together and in order."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_order(turns: DataFrame, *order: str) -> DataFrame:
    """The turns of each conversation next to each other, by ``order`` with nulls first.

    Turns without ``conv_id`` belong to no conversation and are left out.
    """
    return turns.where("conv_id IS NOT NULL").repartition("conv_id") \
        .sortWithinPartitions("conv_id", *[F.asc_nulls_first(c) for c in order])


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """``(conv_id, rows)`` of each conversation; rows hold the columns after the first, ``conv_id``."""
    current, rows = None, []
    for batch in batches:
        ids, *columns = (column.to_pylist() for column in batch.columns)
        for conv_id, row in zip(ids, zip(*columns)):
            if rows and conv_id != current:
                yield current, rows
                rows = []
            current = conv_id
            rows.append(row)
    if rows:
        yield current, rows
