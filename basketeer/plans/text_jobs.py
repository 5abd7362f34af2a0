"""Batch jobs over folders of text files: word count and text-basket mining.

All read every visible file below the input path, subfolders included, and
fail when the output path exists unless ``mode="overwrite"``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from basketeer.operators.baskets import text_baskets
from basketeer.operators.mining import frequent_itemsets
from basketeer.operators.rules import derive_rules
from basketeer.operators.text import sort_by_key, word_count
from basketeer.plans.mining_sql import itemsets_sql, rules_sql, support_thresholds
from basketeer.plans import wordcount
from basketeer.session import scratch_path
from basketeer.sources.results import (read_rules_text, write_itemsets_text, write_parquet,
                                       write_rules_text)
from basketeer.sources.text import read_lines, write_counts

TEXT_SUPPORT = 0.005
TEXT_CONFIDENCE = 0.3


def word_count_job(spark: SparkSession, input_path: str, output_path: str,
                   mode: str = "errorifexists") -> None:
    """Count every token of the files and write sorted ``token<TAB>count`` lines."""
    counts = word_count(read_lines(spark, input_path), "line")
    write_counts(sort_by_key(counts, "token"), output_path, mode=mode)


def _file_baskets(spark: SparkSession, input_path: str):
    return text_baskets(read_lines(spark, input_path), strip_marks=False)


def text_basket_itemsets_job(spark: SparkSession, input_path: str, output_path: str,
                             mode: str = "errorifexists", min_support=TEXT_SUPPORT) -> None:
    """Mine every frequent itemset of the text baskets; write ``items<TAB>freq`` lines."""
    itemsets = frequent_itemsets(_file_baskets(spark, input_path), min_support=min_support)
    write_itemsets_text(itemsets, output_path, mode=mode)


def text_basket_itemsets(spark: SparkSession, input_path: str, min_support=TEXT_SUPPORT):
    return frequent_itemsets(_file_baskets(spark, input_path), min_support=min_support)


def text_basket_rules_job(spark: SparkSession, input_path: str, output_path: str,
                          mode: str = "errorifexists", min_support=TEXT_SUPPORT,
                          min_confidence=TEXT_CONFIDENCE) -> None:
    """Mine rules of the text baskets and write them as Parquet."""
    itemsets = frequent_itemsets(_file_baskets(spark, input_path), min_support=min_support)
    write_parquet(derive_rules(itemsets, min_confidence), output_path, mode)


def rules_text_roundtrip(spark: SparkSession, tables: str, out: str | None = None,
                         mode: str = "errorifexists"):
    """Rules of the legacy basket lines, written as text lines and read back."""
    path = out if out is not None else scratch_path(spark, "text_rules")
    itemsets = frequent_itemsets(wordcount.text_baskets(spark, tables), min_support=TEXT_SUPPORT)
    write_rules_text(derive_rules(itemsets, TEXT_CONFIDENCE), path, mode)
    return read_rules_text(spark, path)


def read_written_itemsets(spark: SparkSession, path: str):
    """Parse a written itemsets folder back into ``itemset, freq``."""
    lines = read_lines(spark, path)
    parts = F.split("line", "\t")
    return lines.select(F.split(parts[0], " ").alias("itemset"),
                        parts[1].cast("bigint").alias("freq"))


# Reference SQL (DuckDB) for the jobs run on export files built from the
# basket_lines table: one file per file_name, rows in line_no order, each
# ended by LF. A file's leading byte-order mark is dropped; lines split at
# LF, CR or CRLF.

_FILE_BASKETS = r"""file_rows AS (
  SELECT CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_name)
              THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END AS line
  FROM basket_lines
), pieces AS (
  SELECT unnest(parts[1:len(parts) - 1]) AS line
  FROM (SELECT regexp_split_to_array(line || chr(10), '\r\n|\r|\n') AS parts FROM file_rows)
), items AS (
  SELECT DISTINCT 0 AS g, basket_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS item
  FROM (SELECT row_number() OVER () AS basket_id, line FROM pieces)
)"""

TEXT_ITEMSETS_SQL = itemsets_sql(_FILE_BASKETS + ",\n" + support_thresholds(5, 1000))

TEXT_RULES_SQL = rules_sql(_FILE_BASKETS + ",\n" + support_thresholds(5, 1000), "0.3")
