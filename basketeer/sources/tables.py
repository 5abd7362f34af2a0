"""Parquet tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    """Scan one table; selecting ``columns`` lets the scan read only those."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def table_exists(spark: SparkSession, table: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)
