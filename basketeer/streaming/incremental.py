"""Frequent itemsets refreshed batch by batch as new till lines land.

Each micro-batch (one landed file per day by default) adds its sold
``(receipt_id, product_id)`` pairs to a basket-items table under its batch id,
so replaying a day rewrites the same folder and counts nothing twice; a
receipt whose lines span several days simply has items in several batches.

The itemsets are not mined again each time. A table of *listed* sets holds the
frequent ones and those somewhat below the threshold, with a bound: no other set
is in more than ``unlisted`` baskets. A batch then costs

- a count of the listed sets in the baskets it changed, before and after;
- a search of these baskets for other sets that gained enough to pass the bound,
  which alone are counted in all baskets.

Sets found in fewer of the changed baskets raise the bound. Only when it would reach
the threshold are all baskets mined again, to list the sets below the threshold anew.
The result after every batch equals mining the whole feed at once.

Each result gets a folder of its own, and readers move on to it once it is complete, so
a stopped refresh leaves the last one. The stream checkpoint records the files consumed,
so a restart resumes at the first unprocessed day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketeer.functions.thresholds import count_threshold
from basketeer.operators.containment import count_candidates
from basketeer.operators.mining import frequent_itemsets, semi_join
from basketeer.session import checkpointed
from basketeer.streaming.tables import batch_path, complete_batches, newest_complete_batch, write_batch
from basketeer.streaming.till_feed import read_feed

ITEMS_SCHEMA = "receipt_id bigint, product_id bigint, batch_id bigint"
# The empty set is always listed, so that an empty result has its numbers too.
LISTED_SCHEMA = "itemset array<bigint>, freq bigint, baskets bigint, min_count bigint, unlisted bigint"
# While few baskets have landed, ceil(min_support * N) is 1 and every subset of
# every basket would be "frequent"; a refresh never mines below two baskets.
MIN_COUNT_FLOOR = 2
# Mining all baskets lists the sets down to this share of the threshold.
LISTED_SHARE = 0.75


def _baskets(items: DataFrame) -> DataFrame:
    return items.groupBy("receipt_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))


def _listed(sets: DataFrame, baskets: int, min_count: int, unlisted: int) -> DataFrame:
    every = sets.sparkSession.createDataFrame([([], baskets)], "itemset array<bigint>, freq bigint")
    numbers = {"baskets": baskets, "min_count": min_count, "unlisted": unlisted}
    return sets.select("itemset", "freq").where((F.size("itemset") > 0) & (F.col("freq") > unlisted)).union(every) \
        .withColumns({name: F.lit(value).cast("bigint") for name, value in numbers.items()})


def mined_sets(items: DataFrame, min_support) -> DataFrame:
    """The listed sets of all baskets, found by mining them."""
    baskets = checkpointed(_baskets(items))
    n = baskets.count()
    min_count = max(MIN_COUNT_FLOOR, count_threshold(n, min_support=min_support))
    lowest = max(MIN_COUNT_FLOOR, int(LISTED_SHARE * min_count))
    return _listed(frequent_itemsets(baskets, min_count=lowest), n, min_count, lowest - 1)


def updated_sets(earlier: DataFrame, batch: DataFrame, listed: DataFrame, min_support) -> DataFrame:
    """The listed sets after ``batch`` has joined the ``earlier`` items, from those ``listed`` before it."""
    state: Row = listed.first()
    batch = checkpointed(batch.select("receipt_id", "product_id").distinct())
    receipts = checkpointed(batch.select("receipt_id").distinct())
    known = semi_join(earlier.select("receipt_id", "product_id"), receipts, ["receipt_id"], receipts.count())
    old = F.array_sort(F.collect_set(F.when(F.col("old"), F.col("product_id"))))
    changed = checkpointed(
        known.withColumn("old", F.lit(True)).union(batch.withColumn("old", F.lit(False))).groupBy("receipt_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("items"), old.alias("before"))
        .where(F.size("items") > F.size("before")))
    n_changed, n_new = changed.agg(F.count("*"), F.count_if(F.size("before") == 0)).first()
    n = state["baskets"] + n_new
    min_count = max(MIN_COUNT_FLOOR, count_threshold(n, min_support=min_support)) if n else MIN_COUNT_FLOOR
    if not n_changed:
        return listed
    enough = max(MIN_COUNT_FLOOR, count_threshold(n_changed, min_support=min_support))
    unlisted = state["unlisted"] + enough - 1
    if unlisted >= min_count:
        return mined_sets(earlier.select("receipt_id", "product_id").union(batch), min_support)

    versions = changed.select(F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), "items"), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("items"))))
        .alias("version")).select("version.*").where(F.size("items") > 0)
    sets = listed.where(F.size("itemset") > 0).select("itemset", "freq")
    gains = count_candidates(versions, sets, by="sign").select("itemset", (F.col("sign") * F.col("freq")).alias("freq"))
    counts = sets.union(gains).groupBy("itemset").agg(F.sum("freq").alias("freq"))

    others = checkpointed(frequent_itemsets(changed, min_count=enough).select("itemset")
                          .join(sets, "itemset", "left_anti"))
    if not others.isEmpty():
        every = _baskets(earlier.select("receipt_id", "product_id").union(batch))
        counts = counts.union(count_candidates(every, others))
    return _listed(counts, n, min_count, unlisted)


def frequent_sets(listed: DataFrame) -> DataFrame:
    """``itemset, freq, support`` of the listed sets that reach the threshold."""
    return listed.where((F.size("itemset") > 0) & (F.col("freq") >= F.col("min_count"))) \
        .select("itemset", "freq", (F.col("freq") / F.col("baskets")).alias("support"))


def start_incremental_itemsets(spark: SparkSession, landing: str, items_table: str,
                               itemsets_table: str, checkpoint: str, min_support=0.003,
                               files_per_batch: int = 1,
                               available_now: bool = False) -> StreamingQuery:
    """Start the refresh stream; each batch ends with a fresh itemsets table.

    The listed sets are kept beside it, in ``<itemsets_table>-listed``.
    """
    listed_table = itemsets_table.rstrip("/") + "-listed"
    feed = read_feed(spark, landing, max_files_per_trigger=files_per_batch)
    pairs = (feed.where(F.col("receipt_id").isNotNull() & (F.col("line_status") == "sold")
                        & F.col("product_id").isNotNull())
             .select("receipt_id", "product_id"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.distinct(), items_table, batch_id)
        items = spark.read.schema(ITEMS_SCHEMA).parquet(items_table)
        # a replayed batch starts from the sets listed before it
        before = [i for i in complete_batches(spark, listed_table) if i < batch_id]
        if before:
            listed = spark.read.schema(LISTED_SCHEMA).parquet(batch_path(listed_table, before[-1]))
            result = updated_sets(items.where(F.col("batch_id") < batch_id), items.where(F.col("batch_id") == batch_id),
                                  listed, min_support)
        else:
            result = mined_sets(items.where(F.col("batch_id") <= batch_id), min_support)
        write_batch(result, listed_table, batch_id)
        listed = spark.read.schema(LISTED_SCHEMA).parquet(batch_path(listed_table, batch_id))
        write_batch(frequent_sets(listed), itemsets_table, batch_id)

    writer = (pairs.writeStream.outputMode("append").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_itemsets(spark: SparkSession, itemsets_table: str) -> DataFrame:
    return spark.read.schema("itemset array<bigint>, freq bigint, support double") \
        .parquet(newest_complete_batch(spark, itemsets_table))
