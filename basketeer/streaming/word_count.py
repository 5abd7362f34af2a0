"""Word counts kept current while text files keep arriving in a landing folder.

New files below the landing folder (subfolders included) are picked up by the
file stream source, which records every file it has handed to a batch in the
query checkpoint: after a restart no file is counted twice and none is
skipped. Running totals live in the streaming state store; each batch upserts
the tokens it changed into the counts table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketeer.operators.text import tokenize
from basketeer.sources.text import visible
from basketeer.streaming.tables import ANY_AGE, read_latest, write_batch

COUNTS_SCHEMA = "token string, freq bigint"


def start_word_count(spark: SparkSession, landing: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = False,
                     max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the folder is drained.

    Every batch costs a round over all partitions of the totals, however little it brings. So where
    many small files land, limit batches by ``max_bytes_per_trigger`` and not by a number of files.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "[^_.]*").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    lines = visible(reader.load(landing), landing).select(F.col("value").alias("line"))
    counts = tokenize(lines, "line").groupBy("token").agg(F.count(F.lit(1)).alias("freq"))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_batch(df, table, batch_id))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current count of every token."""
    return read_latest(spark, table, COUNTS_SCHEMA, ["token"])
