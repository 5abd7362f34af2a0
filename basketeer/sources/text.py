"""Text scans and the tab-separated count sink.

``read_lines`` follows Hadoop's text input: lines end at LF, CR or CRLF, a
byte-order mark at the start of a file is dropped, files and folders whose
names start with ``_`` or ``.`` are skipped, and compressed files are decoded
by extension. Subfolders are read too (``recursiveFileLookup``): a plain text
scan would silently skip ordinary subfolders and files next to ``k=v`` ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_MODES = ("errorifexists", "error", "overwrite")


def visible(scan: DataFrame, path: str) -> DataFrame:
    """The rows of a scan of ``path``, without files in hidden folders below it.

    A plain scan skips names that start with ``_`` or ``.``, but reads folders named like ``_x=1``.
    Spark applies this filter to the list of files, before it reads any.
    """
    jvm = scan.sparkSession.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    root = root.getFileSystem(scan.sparkSession.sparkContext._jsc.hadoopConfiguration()).makeQualified(root)
    depth = len([part for part in root.toUri().getPath().split("/") if part])
    # scheme://authority/ and the folders of the input come first; a glob has as many as it matches
    below = F.regexp_replace("_metadata.file_path", rf"^[a-z0-9+.-]+:(//[^/]*)?(/+[^/]+){{{depth}}}", "")
    return scan.where(~below.rlike("/[_.]"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every visible file under ``path``: column ``line``."""
    scan = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "[^_.]*").text(path)
    return visible(scan, path).select(F.col("value").alias("line"))


def _check_mode(mode: str) -> str:
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, got {mode!r}")
    return mode


def write_lines(df: DataFrame, path: str, line: str | Column = "line",
                mode: str = "errorifexists") -> None:
    """Write one string column as UTF-8 text lines; no header, no quoting.

    Readers drop a byte-order mark at the start of a file, so a first line that
    begins with one gets another in front.
    """
    col = F.col(line) if isinstance(line, str) else line
    # the lower 33 bits of this id count the rows of a partition, and so of a file
    first_in_file = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    marked = F.when(first_in_file & col.startswith("\ufeff"), F.concat(F.lit("\ufeff"), col)).otherwise(col)
    df.select(marked.alias("value")).write.mode(_check_mode(mode)).text(path)


def _required(col: Column, name: str) -> Column:
    return F.when(col.isNull(), F.raise_error(F.lit(f"null {name} cannot be written"))) \
        .otherwise(col)


def count_line(key: str = "token", count: str = "freq") -> Column:
    """``key<TAB>count``; a null field raises instead of writing a short line."""
    return F.concat(_required(F.col(key), key), F.lit("\t"),
                    _required(F.col(count), count).cast("string"))


def write_counts(df: DataFrame, path: str, key: str = "token", count: str = "freq",
                 mode: str = "errorifexists") -> None:
    """Write ``key<TAB>count`` lines, keeping the frame's row order within files.

    Uses the text writer rather than CSV, which would quote a token like
    ``a"b``. Fails when ``path`` exists unless ``mode="overwrite"``.
    """
    write_lines(df, path, count_line(key, count), mode)
