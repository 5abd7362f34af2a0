"""Imports legacy basket exports as baskets of product ids.

An import writes its baskets and the tokens it could not resolve to new folders, and at
last the list of its files. This list makes the import visible: readers take each file's
rows from the last import that lists it. So an import replaces the rows of its files in
both tables at once, also of a file that has become empty, and one that was stopped
midway leaves no trace.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketeer.functions.text import strip_bom, tokens
from basketeer.operators.mining import semi_join
from basketeer.session import checkpointed, scratch_path
from basketeer.sources.tables import read_table
from basketeer.streaming.tables import complete_batches, write_batch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BASKETS = "file_name string, line_no bigint, items array<bigint>, n_unresolved bigint"
UNRESOLVED = "file_name string, line_no bigint, token string, reason string"


def _folded(text: str) -> Column:
    """A-Z in lower case; all other characters, such as É, stay as they are."""
    return F.translate(text, UPPER, LOWER)


def resolve_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``file_name, line_no, items, unresolved``: the product ids of each line, and its other tokens with a reason.

    A token stands for the only product whose SKU it equals, apart from the case of A-Z. ``unknown`` tokens fit no
    product, ``ambiguous`` ones fit several. Repeated deliveries of a line count once.
    """
    skus = checkpointed(products.groupBy(_folded("sku").alias("key"))
                        .agg(F.min("product_id").alias("product"), (F.countDistinct("product_id") > 1).alias("several")))
    words = lines.dropDuplicates(["file_name", "line_no"]) \
        .select("file_name", "line_no", F.explode(tokens(strip_bom("line"))).alias("token")) \
        .withColumn("key", _folded("token"))
    fit = semi_join(words, skus, ["key"], skus.count(), how="left")
    reason = F.when(F.col("product").isNull(), "unknown").when(F.col("several"), "ambiguous")
    return fit.withColumn("reason", reason).groupBy("file_name", "line_no").agg(
        F.array_sort(F.collect_set(F.when(F.col("reason").isNull(), F.col("product")))).alias("items"),
        F.collect_list(F.when(F.col("reason").isNotNull(), F.struct("token", "reason"))).alias("unresolved"))


def import_files(lines: DataFrame, products: DataFrame, folder: str, files: DataFrame | None = None) -> None:
    """Import ``lines`` (file_name, line_no, line) into the tables below ``folder``.

    ``files`` (file_name) lists the files that the import covers; left out, these are the files in ``lines``. A
    file without any line must be listed, so that its earlier rows go.
    """
    spark, log = lines.sparkSession, os.path.join(folder, "files")
    number = max(complete_batches(spark, log), default=-1) + 1
    resolved = checkpointed(resolve_lines(lines, products))
    write_batch(resolved.where(F.size("items") > 0).select(
        "file_name", "line_no", "items", F.size("unresolved").cast("bigint").alias("n_unresolved")),
        os.path.join(folder, "baskets"), number)
    write_batch(resolved.select("file_name", "line_no", F.inline("unresolved")), os.path.join(folder, "unresolved"), number)
    write_batch((lines if files is None else files).select("file_name").distinct(), log, number)


def _current(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    files = spark.read.schema("file_name string, batch_id bigint").parquet(os.path.join(folder, "files"))
    last = files.groupBy("file_name").agg(F.max("batch_id").alias("batch_id"))
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(os.path.join(folder, table))
    return rows.join(last, ["file_name", "batch_id"], "left_semi").drop("batch_id")


def imported_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, items, n_unresolved`` of each file's last import."""
    return _current(spark, folder, "baskets", BASKETS)


def unresolved_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, token, reason`` of each file's last import."""
    return _current(spark, folder, "unresolved", UNRESOLVED)


def legacy_basket_import_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Import all legacy export lines and return the current baskets."""
    folder = out if out is not None else scratch_path(spark, "legacy_baskets")
    import_files(read_table(spark, tables, "basket_lines"), read_table(spark, tables, "products"), folder)
    return imported_baskets(spark, folder)


# Reference SQL (DuckDB) over the tables registered as views under their names.
LEGACY_BASKETS_SQL = r"""
WITH words AS (
  SELECT file_name, line_no, unnest(regexp_extract_all(regexp_replace(line, '^\x{FEFF}', ''), '[^ \t\n\r\f]+')) AS token
  FROM basket_lines
), skus AS (
  SELECT translate(sku, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key,
         min(product_id) AS product, count(DISTINCT product_id) AS n
  FROM products GROUP BY key
)
SELECT file_name, line_no, list_sort(list(DISTINCT product) FILTER (n = 1)) AS items,
       count(*) - count(*) FILTER (n = 1) AS n_unresolved
FROM words LEFT JOIN skus ON key = translate(token, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY file_name, line_no HAVING count(*) FILTER (n = 1) > 0
"""
