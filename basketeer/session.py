"""Spark session and scratch-space helpers.

Level-wise mining loops cut their lineage with ``DataFrame.checkpoint()``, and
jobs that must leave written tables behind write them below a shared folder.
Both use the checkpoint directory the session names in ``spark.checkpoint.dir``.
Only a local-mode session without one gets a private temporary folder; a
cluster session without a shared checkpoint directory is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Spark then deletes the shuffle files of a query as soon as it has ended.
TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MADE: set[str] = set()

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "basketeer", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and UTC as the time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketeer-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder: the mining loops "
        "checkpoint each level there")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint directory for a job's output."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "outputs", f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def _tidy_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that are planned and run inside leave no shuffle files behind; their result is stored elsewhere."""
    before = spark.conf.get(TIDY, None)
    spark.conf.set(TIDY, "true")
    try:
        yield
    finally:
        spark.conf.unset(TIDY) if before is None else spark.conf.set(TIDY, before)


def checkpointed(df):
    """Materialise ``df`` in the reliable checkpoint directory and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    with _tidy_shuffles(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` written as compressed Parquet to a new scratch path, and this path. Smaller than a checkpoint."""
    path = scratch_path(df.sparkSession, name)
    with _tidy_shuffles(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    _MADE.add(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, *paths: str) -> None:
    """Delete tables that :func:`stored` has written in this process and nothing needs any more."""
    for name in paths:
        if name not in _MADE:
            raise ValueError(f"{name} was not stored by this process")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        _MADE.remove(name)
