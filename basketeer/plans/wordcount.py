"""Token counts over basket export lines and review bodies.

A token is a maximal run of characters other than space, tab, LF, CR and form
feed; everything else, case and Unicode form included, is kept as is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketeer.functions.thresholds import ceil_scaled, count_threshold
from basketeer.operators.baskets import text_baskets as baskets_of_lines
from basketeer.operators.mining import grouped_frequent_itemsets, prepare_baskets
from basketeer.operators.text import sort_by_key, tokenize, word_count as count_words
from basketeer.plans.mining_sql import frequent_itemsets_ctes
from basketeer.session import checkpointed, scratch_path
from basketeer.sources.tables import read_table
from basketeer.sources.text import read_lines, write_counts


def basket_lines(spark: SparkSession, tables: str, columns=("file_name", "line_no", "line")):
    return read_table(spark, tables, "basket_lines", list(columns))


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every distinct token over all basket text lines."""
    return count_words(basket_lines(spark, tables, ["line"]), "line")


def sorted_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """The word count in ascending UTF-8 byte order of token, globally."""
    return sort_by_key(word_count(spark, tables), "token")


def tokenize_lines(spark: SparkSession, tables: str) -> DataFrame:
    """One row per token occurrence with its row's key and 0-based position."""
    toks = tokenize(basket_lines(spark, tables), "line", keep=["file_name", "line_no"],
                    with_pos=True)
    return toks.select("file_name", "line_no", F.col("pos").cast("int"), "token")


def counts_text_roundtrip(spark: SparkSession, tables: str, out: str | None = None,
                          mode: str = "errorifexists") -> DataFrame:
    """Write the word count as ``token<TAB>freq`` lines and read the lines back."""
    path = out if out is not None else scratch_path(spark, "word_counts")
    write_counts(word_count(spark, tables), path, mode=mode)
    return read_lines(spark, path)


def text_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Each non-blank export line as a basket of its distinct, sorted tokens."""
    return baskets_of_lines(basket_lines(spark, tables), keep=["file_name", "line_no"])


def _reviews(spark: SparkSession, tables: str, columns) -> DataFrame:
    return read_table(spark, tables, "product_reviews", list(columns))


def review_word_count_by_lang(spark: SparkSession, tables: str) -> DataFrame:
    """Token occurrences in review bodies per language label (null is a label)."""
    bodies = _reviews(spark, tables, ["lang", "body"]).where(F.col("body").isNotNull())
    return count_words(bodies, "body", by=["lang"])


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Split ``token<TAB>freq`` lines at the last tab back into counts."""
    return lines.select(F.regexp_extract("line", r"(?s)^(.*)\t([0-9]+)$", 1).alias("token"),
                        F.regexp_extract("line", r"(?s)^(.*)\t([0-9]+)$", 2).cast("bigint")
                        .alias("freq"))


def review_word_count_job(spark: SparkSession, tables: str, out: str | None = None,
                          mode: str = "errorifexists") -> DataFrame:
    """Write the sorted review word count as text lines; return them parsed."""
    path = out if out is not None else scratch_path(spark, "review_word_count")
    counts = count_words(_reviews(spark, tables, ["body"]), "body")
    write_counts(sort_by_key(counts, "token"), path, mode=mode)
    return sort_by_key(parse_count_lines(read_lines(spark, path)), "token")


def file_local_itemsets(spark: SparkSession, tables: str, min_support=0.005,
                        floor: int = 2) -> DataFrame:
    """Itemsets frequent within each export file at the file's share of the threshold.

    ``local_min_count = max(2, ceil(min_count * n_file / N))`` with
    ``min_count = ceil(min_support * N)`` over all text baskets.
    """
    baskets = prepare_baskets(baskets_of_lines(basket_lines(spark, tables), keep=["file_name"]),
                              by=["file_name"])
    n = baskets.count()
    if n == 0:
        return spark.createDataFrame([], "file_name string, itemset array<string>, freq bigint")
    min_count = count_threshold(n, min_support=min_support)
    thresholds = checkpointed(
        baskets.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_f"))
        .select("file_name", F.greatest(F.lit(floor).cast("bigint"),
                                        ceil_scaled("n_f", min_count, n)).alias("min_count")))
    local = grouped_frequent_itemsets(baskets, by=["file_name"], thresholds=thresholds)
    return local.select("file_name", "itemset", "freq")


# Reference SQL (DuckDB) over the tables registered as views under their names.

TOKEN_COUNTS_SQL = r"""
SELECT token, count(*) AS freq
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM basket_lines)
GROUP BY token
"""

SORTED_TOKEN_COUNTS_SQL = TOKEN_COUNTS_SQL + "ORDER BY token\n"

LINE_TOKENS_SQL = r"""
SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
FROM (SELECT file_name, line_no, toks, unnest(generate_series(1, len(toks))) AS i
      FROM (SELECT file_name, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks
            FROM basket_lines))
"""

COUNT_LINES_SQL = r"""
SELECT token || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM basket_lines)
GROUP BY token
"""

TEXT_BASKETS_SQL = r"""
SELECT file_name, line_no, items
FROM (SELECT file_name, line_no,
             list_sort(list_distinct(regexp_extract_all(
                 regexp_replace(line, '^\x{FEFF}', ''), '[^ \t\n\r\f]+'))) AS items
      FROM basket_lines)
WHERE len(items) > 0
"""

REVIEW_TOKEN_COUNTS_BY_LANG_SQL = r"""
SELECT lang, token, count(*) AS freq
FROM (SELECT lang, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS token
      FROM product_reviews WHERE body IS NOT NULL)
GROUP BY lang, token
"""

REVIEW_TOKEN_COUNTS_SQL = r"""
SELECT token, count(*) AS freq
FROM (SELECT unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS token
      FROM product_reviews WHERE body IS NOT NULL)
GROUP BY token
ORDER BY token
"""

# Export files start with the first line of each file; a byte-order mark there
# is dropped by the text scan, anywhere else it is kept.
FILE_TOKEN_COUNTS_SQL = r"""
WITH lines AS (
  SELECT CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_name)
              THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END AS line
  FROM basket_lines
)
SELECT token, count(*) AS freq
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM lines)
GROUP BY token
ORDER BY token
"""

# One row per line of the export files: a row's text plus its LF, split at
# LF, CR or CRLF, without the empty piece after the final line end.
FILE_LINES_SQL = r"""
WITH lines AS (
  SELECT CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_name)
              THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END AS line
  FROM basket_lines
), pieces AS (
  SELECT regexp_split_to_array(line || chr(10), '\r\n|\r|\n') AS parts FROM lines
)
SELECT unnest(parts[1:len(parts) - 1]) AS line FROM pieces
"""

FILE_LOCAL_ITEMSETS_SQL = r"""
WITH items AS (
  SELECT DISTINCT file_name AS g, row_id AS basket_id, unnest(toks) AS item
  FROM (SELECT file_name, row_number() OVER () AS row_id,
               regexp_extract_all(regexp_replace(line, '^\x{FEFF}', ''), '[^ \t\n\r\f]+') AS toks
        FROM basket_lines)
), overall AS (
  SELECT count(DISTINCT basket_id) AS n_all, (count(DISTINCT basket_id) * 5 + 999) // 1000 AS m
  FROM items
), thresholds AS (
  SELECT g, count(DISTINCT basket_id) AS n,
         greatest(2, (max(m) * count(DISTINCT basket_id) + max(n_all) - 1) // max(n_all))
             AS min_count
  FROM items, overall GROUP BY g
),
""" + frequent_itemsets_ctes() + """
SELECT g AS file_name, itemset, freq FROM fi
"""
