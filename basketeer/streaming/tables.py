"""Tables that a stream updates batch by batch, idempotently.

Each micro-batch writes its rows to ``<table>/batch_id=<id>`` with overwrite,
so a replayed batch replaces its own output. An *upsert* table stores, per
batch, the new value of every key the batch changed; readers take the value
of each key from its latest batch. A *delta* table stores increments that
readers sum per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# a file source skips files much older than the newest unless told otherwise
ANY_AGE = "36500d"


def batch_path(table: str, batch_id: int) -> str:
    return os.path.join(table, f"batch_id={int(batch_id)}")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def _read_all(spark: SparkSession, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema + ", batch_id bigint").parquet(table)


def read_latest(spark: SparkSession, table: str, schema: str, keys) -> DataFrame:
    """Current value of every key of an upsert table (the row of its latest batch)."""
    rows = _read_all(spark, table, schema)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = F.max_by(F.struct(*values), "batch_id").alias("_v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c)
                                                          for c in values])


def read_summed(spark: SparkSession, table: str, schema: str, keys, values) -> DataFrame:
    """Sum of the increments of a delta table per key."""
    rows = _read_all(spark, table, schema)
    return rows.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])


def complete_batches(spark: SparkSession, table: str) -> list[int]:
    """Ids of the batches whose write has finished, ascending; a stopped write does not count."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(os.path.join(table, "batch_id=*", "_SUCCESS"))
    fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in fs.globStatus(done) or [])


def newest_complete_batch(spark: SparkSession, table: str) -> str:
    """Folder of the latest batch whose write has finished."""
    ids = complete_batches(spark, table)
    if not ids:
        raise FileNotFoundError(f"no complete batch in {table}")
    return batch_path(table, ids[-1])
