"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id as decimal text, modulo ``divisor``: a fixed split of the documents."""
    return F.crc32(F.col(id_col).cast("string")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, usable: Column | None = None,
                    id_col: str = "doc_id", text_col: str = "text", max_rows: int = 8000,
                    max_chars: int = 200_000) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``max_rows`` documents, chosen by a hash of their ids.

    ``usable`` is a condition on the columns of ``labels`` that keeps held-out
    rows away from training. Labels other than 0 and 1, null ids and texts longer
    than ``max_chars`` are not used. An id with several labels counts as 1 if any
    of them is 1. The sample is small by construction, so it is sent to the
    documents and not the other way round; no text is shuffled.
    """
    usable = F.lit(True) if usable is None else usable
    chosen = (labels.where(usable & F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("content")) \
        .where(F.length("content") <= max_chars)
    rows = (texts.join(F.broadcast(chosen), "id")
            .orderBy(F.xxhash64("id"), "id", "content").limit(max_rows)
            .select("content", "label").collect())
    return [r["content"] for r in rows], [r["label"] for r in rows]
