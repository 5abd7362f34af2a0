"""Sinks for itemsets and rules: Parquet, or text lines of joined items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketeer.functions.text import SEPARATOR_PATTERN
from basketeer.sources.text import _check_mode, count_line, read_lines, write_lines


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by=()) -> None:
    """Write a Parquet folder; fails if it exists unless ``mode="overwrite"``."""
    writer = df.write.mode(_check_mode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def joined_items(col: str = "itemset"):
    """Items as decimal text joined by one space; an item holding a delimiter raises.

    A space, tab, LF, CR or form feed inside an item would make the written
    line impossible to split back into the same items, so it is rejected.
    """
    as_text = F.transform(F.col(col), lambda x: x.cast("string"))
    bad = F.exists(as_text, lambda x: x.isNull() | x.rlike(SEPARATOR_PATTERN) | (x == ""))
    return F.when(bad, F.raise_error(F.lit(f"an item of {col} contains white space")))\
        .otherwise(F.array_join(as_text, " "))


def write_itemsets_text(df: DataFrame, path: str, itemset: str = "itemset",
                        count: str = "freq", mode: str = "errorifexists") -> None:
    """One line per itemset: items joined by a space, a tab, then the count."""
    framed = df.select(joined_items(itemset).alias("_items"), F.col(count))
    write_lines(framed, path, count_line("_items", count), mode)


def read_itemsets_text(spark: SparkSession, path: str, item_type: str = "string") -> DataFrame:
    """Parse lines written by :func:`write_itemsets_text` back into arrays."""
    lines = read_lines(spark, path)
    parts = F.split(F.col("line"), "\t")
    return lines.select(
        F.transform(F.split(parts.getItem(0), " "), lambda x: x.cast(item_type)).alias("itemset"),
        parts.getItem(1).cast("bigint").alias("freq"))


RULE_FIELDS = ("antecedent", "consequent", "freq", "support", "confidence", "lift")


def write_rules_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One line per rule: both item lists, each joined by a space, and the four numbers, tab-separated.

    Numbers are written with all the digits that give back the same value.
    """
    fields = [joined_items(c) if c in ("antecedent", "consequent") else F.col(c).cast("string") for c in RULE_FIELDS]
    write_lines(df, path, F.concat_ws("\t", *fields), mode)


def read_rules_text(spark: SparkSession, path: str, item_type: str = "string") -> DataFrame:
    """Parse lines written by :func:`write_rules_text` back into rules."""
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    parts = F.split("value", "\t")
    items = [F.transform(F.split(parts[i], " "), lambda x: x.cast(item_type)).alias(c)
             for i, c in enumerate(RULE_FIELDS[:2])]
    numbers = [parts[i].cast("bigint" if i == 2 else "double").alias(RULE_FIELDS[i]) for i in range(2, 6)]
    return lines.select(*items, *numbers)


def write_results(df: DataFrame, path: str, format: str = "parquet",
                  mode: str = "errorifexists") -> None:
    """Write itemsets or rules as Parquet or as text lines."""
    if format == "parquet":
        write_parquet(df, path, mode)
    elif format == "text":
        (write_rules_text if "antecedent" in df.columns else write_itemsets_text)(df, path, mode=mode)
    else:
        raise ValueError(f"format must be 'parquet' or 'text', got {format!r}")
