"""Streaming jobs over the live till feed (receipt lines as they are received).

The feed is a folder that receives Parquet files of receipt lines in arrival
order. A row is *on time* when it arrives at most two hours after it was
scanned. Rows with a null ``receipt_id`` are heartbeats: they carry no line
and only move event time forward, which lets windows and baskets close when
the feed goes quiet (or ends).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketeer.sources.tables import table_exists
from basketeer.streaming.tables import (ANY_AGE, batch_path, complete_batches, newest_complete_batch, read_latest,
                                        read_summed, write_batch)

LINE_SCHEMA = ("receipt_id bigint, line_no int, product_id bigint, qty int, "
               "unit_price decimal(10,2), line_status string, scanned_at timestamp, "
               "received_at timestamp")
LATENESS = "2 hours"


def read_feed(spark: SparkSession, landing: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true") \
        .option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def _start(stream: DataFrame, mode: str, sink, checkpoint: str,
           available_now: bool) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _on_time() -> F.Column:
    return F.col("received_at") <= F.col("scanned_at") + F.expr(f"INTERVAL {LATENESS}")


def _sold() -> F.Column:
    return (F.col("line_status") == "sold") & F.col("product_id").isNotNull()


# --- running sold-line counts per product -------------------------------------

PRODUCT_COUNTS_SCHEMA = "product_id bigint, n_lines bigint, qty bigint"


def start_product_line_counts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                              available_now: bool = False,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count each sold line once per ``(receipt_id, line_no)``, however often it arrives.

    Recognising repeats across the whole stream needs the keys of all lines
    seen; they sit in the state store, partitioned by key over the cluster.
    Each batch adds its new lines to the counts before it and writes the counts of all products, a table no
    larger than the range. A replayed batch starts from the same counts and replaces its own.
    """
    lines = read_feed(spark, landing, max_files_per_trigger) \
        .where(F.col("receipt_id").isNotNull() & _sold())
    first_copies = lines.dropDuplicates(["receipt_id", "line_no"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select("product_id", F.lit(1).cast("bigint").alias("n_lines"), F.col("qty").cast("bigint"))
        before = [b for b in complete_batches(batch.sparkSession, table) if b < batch_id]
        if before:
            counts = counts.union(batch.sparkSession.read.schema(PRODUCT_COUNTS_SCHEMA).parquet(batch_path(table, before[-1])))
        write_batch(counts.groupBy("product_id").agg(F.sum("n_lines").alias("n_lines"), F.sum("qty").alias("qty")),
                    table, batch_id)

    return _start(first_copies, "append", sink, checkpoint, available_now)


def read_product_line_counts(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(PRODUCT_COUNTS_SCHEMA).parquet(newest_complete_batch(spark, table))


# --- baskets assembled from on-time rows ---------------------------------------

OPEN_SCHEMA = "receipt_id bigint, items array<bigint>, lines array<int>, last_scan timestamp"
BASKETS_SCHEMA = "receipt_id bigint, items array<bigint>, lines array<int>"
CLOCK_SCHEMA = "latest timestamp"


def start_basket_assembly(spark: SparkSession, landing: str, table: str, checkpoint: str,
                          pause: str = "24 hours", available_now: bool = False,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Assemble baskets from on-time rows; late rows go to a side table.

    ``<table>/open`` holds the receipts that may still grow, as of each batch, so a row counts wherever
    its file stands in the order of arrival. A basket is appended to ``<table>/baskets`` once no on-time line can
    follow: when the latest arrival lies two hours behind the end of the longest ``pause`` within a receipt.
    A replayed batch starts from the same open receipts and replaces its own rows.
    """
    open_receipts, baskets, late, clock = (os.path.join(table, t) for t in ("open", "baskets", "late", "clock"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        session, real = batch.sparkSession, batch.where(F.col("receipt_id").isNotNull())
        before = [b for b in complete_batches(session, open_receipts) if b < batch_id]
        write_batch(real.where(~_on_time()), late, batch_id)
        times = batch.select(F.col("received_at").alias("latest"))
        held = real.where(_on_time()).select(
            "receipt_id", F.array_compact(F.array(F.when(_sold(), F.col("product_id")))).alias("items"),
            F.array("line_no").alias("lines"), F.col("scanned_at").alias("last_scan"))
        if before:
            times = times.union(session.read.schema(CLOCK_SCHEMA).parquet(batch_path(clock, before[-1])))
            held = held.union(session.read.schema(OPEN_SCHEMA).parquet(batch_path(open_receipts, before[-1])))
        write_batch(times.agg(F.max("latest").alias("latest")), clock, batch_id)
        latest = session.read.schema(CLOCK_SCHEMA).parquet(batch_path(clock, batch_id)).first()[0]
        receipts = held.groupBy("receipt_id").agg(
            *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("items", "lines")],
            F.max("last_scan").alias("last_scan")).persist()
        closed = F.col("last_scan") + F.expr(f"INTERVAL {pause}") + F.expr(f"INTERVAL {LATENESS}") <= F.lit(latest)
        write_batch(receipts.where(closed).drop("last_scan"), baskets, batch_id)
        write_batch(receipts.where(~closed), open_receipts, batch_id)
        receipts.unpersist()

    return _start(read_feed(spark, landing, max_files_per_trigger), "append", sink, checkpoint, available_now)


def read_assembled_baskets(spark: SparkSession, table: str) -> DataFrame:
    """Closed baskets with ``n_late``: lines of the receipt that never arrived on time."""
    baskets = spark.read.schema(BASKETS_SCHEMA).option("recursiveFileLookup", "true").parquet(os.path.join(table, "baskets"))
    late = spark.read.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(os.path.join(table, "late")) \
        .select("receipt_id", "line_no").distinct()
    on_time = baskets.select("receipt_id", F.explode("lines").alias("line_no"))
    n_late = (late.join(on_time, ["receipt_id", "line_no"], "left_anti")
              .groupBy("receipt_id").agg(F.count(F.lit(1)).alias("n_late")))
    return (baskets.where(F.size("items") > 0).join(n_late, "receipt_id", "left")
            .select("receipt_id", "items", F.coalesce("n_late", F.lit(0).cast("bigint")).alias("n_late")))


# --- co-purchase pair counts over assembled baskets -------------------------------

BASKET_ITEMS_SCHEMA = "receipt_id bigint, product_id bigint"
PAIR_COUNTS_SCHEMA = "product_a bigint, product_b bigint, n_baskets bigint"


def _completed_pairs(baskets: DataFrame) -> DataFrame:
    """Pairs that the ``fresh`` items complete, among themselves and with those ``known`` of their receipts."""
    others = F.concat("known", F.slice("fresh", F.col("_i") + 2, F.size("fresh")))
    return baskets.select("known", "fresh", F.posexplode("fresh").alias("_i", "_x")) \
        .select("_x", F.explode(others).alias("_y")) \
        .select(F.least("_x", "_y").alias("product_a"), F.greatest("_x", "_y").alias("product_b"))


def start_pair_counts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      available_now: bool = False,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running co-purchase counts: each batch adds the pairs its lines completed.

    ``<table>/items`` keeps the items of every basket by the batch that brought
    them first, so nothing expires: neither the order of arrival nor a pause within
    a receipt changes the counts. A replayed batch compares itself with the batches
    before it only, and replaces its own rows.
    """
    lines = read_feed(spark, landing, max_files_per_trigger) \
        .where(F.col("receipt_id").isNotNull() & _on_time() & _sold()).select("receipt_id", "product_id")
    items, pairs = os.path.join(table, "items"), os.path.join(table, "pairs")

    def sink(batch: DataFrame, batch_id: int) -> None:
        session, rows = batch.sparkSession, batch.withColumn("earlier", F.lit(False))
        if table_exists(session, items):
            rows = rows.union(session.read.schema(BASKET_ITEMS_SCHEMA + ", batch_id bigint").parquet(items)
                              .where(F.col("batch_id") < batch_id).drop("batch_id").withColumn("earlier", F.lit(True)))
        product = F.col("product_id")
        # one shuffle brings a receipt's known and received items together, for both tables
        baskets = rows.groupBy("receipt_id").agg(F.collect_set(F.when(F.col("earlier"), product)).alias("known"),
                                                 F.collect_set(F.when(~F.col("earlier"), product)).alias("received")) \
            .select("receipt_id", "known", F.array_except("received", "known").alias("fresh")) \
            .where(F.size("fresh") > 0).persist()
        write_batch(baskets.select("receipt_id", F.explode("fresh").alias("product_id")), items, batch_id)
        write_batch(_completed_pairs(baskets).groupBy("product_a", "product_b")
                    .agg(F.count(F.lit(1)).alias("n_baskets")), pairs, batch_id)
        baskets.unpersist()

    return _start(lines, "append", sink, checkpoint, available_now)


def read_pair_counts(spark: SparkSession, table: str, min_baskets: int = 20) -> DataFrame:
    counts = read_summed(spark, os.path.join(table, "pairs"), PAIR_COUNTS_SCHEMA,
                         ["product_a", "product_b"], ["n_baskets"])
    return counts.where(F.col("n_baskets") >= min_baskets)


# --- top products per scanning hour ---------------------------------------------

HOURLY_SCHEMA = "window_start timestamp, rank int, product_id bigint, n_lines bigint"


def start_hourly_top_products(spark: SparkSession, landing: str, table: str, checkpoint: str,
                              k: int = 10, available_now: bool = False,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Top ``k`` products per UTC scanning hour, emitted once the hour is final.

    Rows over two hours late are dropped. A line counts once per
    ``(receipt_id, line_no)``; an on-time copy arrives at most two hours after
    its scan, so the deduplication state of a line is dropped once the
    scan-time watermark has passed it.
    """
    feed = read_feed(spark, landing, max_files_per_trigger).withWatermark("scanned_at", LATENESS)
    lines = (feed.where(F.col("receipt_id").isNull() | (_on_time() & _sold()))
             .dropDuplicatesWithinWatermark(["receipt_id", "line_no"])
             .where(F.col("receipt_id").isNotNull()))
    counts = (lines.groupBy(F.window("scanned_at", "1 hour").alias("w"), "product_id")
              .agg(F.count(F.lit(1)).alias("n_lines")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        order = Window.partitionBy("window_start").orderBy(F.col("n_lines").desc(), "product_id")
        ranked = (batch.select(F.col("w.start").alias("window_start"), "product_id", "n_lines")
                  .withColumn("rank", F.row_number().over(order).cast("int"))
                  .where(F.col("rank") <= k))
        write_batch(ranked.select("window_start", "rank", "product_id", "n_lines"), table,
                    batch_id)

    return _start(counts, "append", sink, checkpoint, available_now)


def read_hourly_top_products(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, HOURLY_SCHEMA, ["window_start", "rank"])


# Reference SQL (DuckDB, session time zone UTC) for the final state of each
# stream after the whole feed, over the tables registered as views.

PRODUCT_LINE_COUNTS_SQL = """
WITH lines AS (
  SELECT receipt_id, line_no, any_value(product_id) AS product_id, any_value(qty) AS qty
  FROM receipt_lines WHERE line_status = 'sold' AND product_id IS NOT NULL
  GROUP BY receipt_id, line_no
)
SELECT product_id, count(*) AS n_lines, CAST(sum(qty) AS BIGINT) AS qty
FROM lines GROUP BY product_id
"""

ASSEMBLED_BASKETS_SQL = """
WITH on_time AS (
  SELECT * FROM receipt_lines WHERE received_at <= scanned_at + INTERVAL 2 HOUR
), baskets AS (
  SELECT receipt_id, list_sort(list_distinct(list(product_id))) AS items FROM on_time
  WHERE line_status = 'sold' AND product_id IS NOT NULL GROUP BY receipt_id
), late AS (
  SELECT receipt_id, line_no FROM receipt_lines
  EXCEPT SELECT receipt_id, line_no FROM on_time
), n_late AS (SELECT receipt_id, count(*) AS n_late FROM late GROUP BY receipt_id)
SELECT b.receipt_id, b.items, coalesce(n.n_late, 0) AS n_late
FROM baskets b LEFT JOIN n_late n USING (receipt_id)
"""

HOURLY_TOP_PRODUCTS_SQL = """
WITH lines AS (
  SELECT DISTINCT receipt_id, line_no, product_id, date_trunc('hour', scanned_at) AS window_start
  FROM receipt_lines
  WHERE received_at <= scanned_at + INTERVAL 2 HOUR
    AND line_status = 'sold' AND product_id IS NOT NULL
), counts AS (
  SELECT window_start, product_id, count(*) AS n_lines FROM lines GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start
                                    ORDER BY n_lines DESC, product_id) AS INTEGER) AS rank
  FROM counts
)
SELECT window_start, rank, product_id, n_lines FROM ranked WHERE rank <= 10
"""

PAIR_COUNTS_SQL = """
WITH items AS (
  SELECT DISTINCT receipt_id, product_id FROM receipt_lines
  WHERE received_at <= scanned_at + INTERVAL 2 HOUR
    AND line_status = 'sold' AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_baskets
FROM items a JOIN items b ON a.receipt_id = b.receipt_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 20
"""
