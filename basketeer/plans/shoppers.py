"""Who buys what in which situation: leaflet products, situations, kinds of trips, niche combinations."""

from __future__ import annotations

import os

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketeer.functions.thresholds import count_threshold
from basketeer.operators.cohesive import cohesive_itemsets
from basketeer.operators.coverage import greedy_cover
from basketeer.plans.assortment import _written
from basketeer.plans.mining_sql import frequent_itemsets_ctes, sold_items
from basketeer.plans.receipts import load_sold_baskets, receipt_lines, sold
from basketeer.plans.taxonomy import _attribute_baskets
from basketeer.plans.temporal import utc
from basketeer.session import checkpointed, scratch_path
from basketeer.sources.results import write_parquet
from basketeer.sources.tables import read_table

BAG_SKU = "HOU-000001"


# --- niche combinations ---------------------------------------------------------

def niche_itemsets_job(spark: SparkSession, tables: str, out: str | None = None,
                       mode: str = "errorifexists") -> DataFrame:
    """Write the products that belong together however rarely they sell: at least one in five
    baskets with any of them holds them all."""
    baskets = checkpointed(load_sold_baskets(spark, tables))
    n = baskets.count()
    min_count = max(5, count_threshold(n, min_support="0.0001"))
    found = cohesive_itemsets(baskets, "0.2", min_count)
    return _written(found.select("itemset", "freq", (F.col("freq") / F.lit(n)).alias("support"), "cohesion"),
                    out, "niche_itemsets", mode)


# --- leaflet products -----------------------------------------------------------

def promotion_reach_job(spark: SparkSession, tables: str, out: str | None = None, mode: str = "errorifexists",
                        k: int = 20) -> DataFrame:
    """Write up to ``k`` leaflet products that together reach the most loyalty members.

    The carrier bag is left out, as nobody comes for it, and so are products missing from the catalogue.
    """
    products = read_table(spark, tables, "products", ["product_id", "sku"])
    offered = products.where(~F.col("sku").eqNullSafe(BAG_SKU)).select("product_id").distinct()
    receipts = read_table(spark, tables, "receipts", ["receipt_id", "member_id"]).where("member_id IS NOT NULL")
    bought = sold(receipt_lines(spark, tables, ["receipt_id", "product_id", "line_status"])) \
        .join(offered, "product_id").join(receipts, "receipt_id")
    members = bought.groupBy("member_id").agg(F.collect_set("product_id").alias("items"))
    return _written(greedy_cover(members, k).withColumnsRenamed({"item": "product_id", "new_groups": "new_members"}),
                    out, "promotion_reach", mode)


# --- shopping situations --------------------------------------------------------

def situation_rules(baskets: DataFrame, min_support="0.003") -> DataFrame:
    """Rules from every combination of circumstances to an item, whatever their lift.

    ``baskets`` has ``circumstances`` (distinct strings, ascending) and ``items``. Baskets are counted by
    all their circumstances first. There are few such combinations, so their subsets are formed from the
    counts and not for each basket.
    """
    n = F.count("*").alias("n")
    whole = checkpointed(baskets.groupBy("circumstances").agg(n))
    by_item = baskets.select("circumstances", F.explode("items").alias("item")).groupBy("circumstances", "item").agg(n)
    by_item = checkpointed(by_item)
    total = whole.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    masks = F.sequence(F.lit(1), F.call_function("shiftleft", F.lit(1), F.size("circumstances")) - 1)
    subsets = F.transform(masks, lambda mask: F.filter(
        "circumstances", lambda _, i: F.call_function("getbit", mask, i) == 1))
    some = F.size("circumstances") > 0

    def summed(counts: DataFrame, name: str, *also: str) -> DataFrame:
        return counts.where(some).select(F.explode(subsets).alias("situation"), "n", *also) \
            .groupBy("situation", *also).agg(F.sum("n").alias(name))

    least = max(2, count_threshold(total, min_support=min_support))
    confidence = F.col("freq") / F.col("n_situation")
    return summed(by_item, "freq", "item").where(F.col("freq") >= least) \
        .join(summed(whole, "n_situation"), "situation") \
        .join(by_item.groupBy("item").agg(F.sum("n").alias("n_item")), "item") \
        .select("situation", "item", "freq", (F.col("freq") / F.lit(total)).alias("support"),
                confidence.alias("confidence"), (confidence / (F.col("n_item") / F.lit(total))).alias("lift"))


def situation_rules_job(spark: SparkSession, tables: str, out: str | None = None,
                        mode: str = "errorifexists") -> DataFrame:
    """Write how much more or less often each category is bought by weekday, store, channel and payment."""
    stores = read_table(spark, tables, "stores", ["store_id", "store_format", "region"])
    receipts = read_table(spark, tables, "receipts", ["receipt_id", "store_id", "channel", "tender", "opened_at"])
    weekday = (F.weekday(utc(spark, "opened_at")) + 1).cast("string")
    known = {"format": F.col("store_format"), "region": F.col("region"), "channel": F.col("channel"),
             "tender": F.col("tender"), "weekday": weekday}
    circumstances = F.array_sort(F.array_compact(F.array(
        *[F.concat(F.lit(f"{name}="), value) for name, value in known.items()])))
    described = receipts.join(stores, "store_id", "left").select("receipt_id", circumstances.alias("circumstances"))
    baskets = _attribute_baskets(spark, tables, "category").join(described, "receipt_id")
    return _written(situation_rules(baskets).withColumnRenamed("item", "category"), out, "situation_rules", mode)


# --- kinds of trips -------------------------------------------------------------

def segmented(baskets: DataFrame, k: int = 8, starts: int = 6) -> DataFrame:
    """``baskets`` (with ``items``) and their ``segment``, from 1 for the largest: k-means on the items held.

    Equal baskets are one weighted point, so the clustering works on the distinct ones. The best of several
    ``starts`` is taken. With ``k`` distinct baskets or fewer, each is its own segment.
    """
    points = checkpointed(baskets.groupBy("items").agg(F.count("*").alias("n")))
    if points.count() <= k:
        found = points.withColumn("cluster", F.col("items"))
    else:
        names = [r[0] for r in points.select(F.explode("items")).distinct().orderBy("col").collect()]
        held = F.array(*[F.array_contains("items", name).cast("double") for name in names])
        data = points.withColumn("features", array_to_vector(held)).cache()
        models = [KMeans(k=k, weightCol="n", tol=0.0, maxIter=200, seed=seed).fit(data) for seed in range(starts)]
        best = min(models, key=lambda model: model.summary.trainingCost)
        found = checkpointed(best.transform(data).select("items", "n", F.col("prediction").alias("cluster")))
        data.unpersist()
    sizes = found.groupBy("cluster").agg(F.sum("n").alias("n"))
    order = Window.orderBy(F.desc("n"), "cluster")  # k rows
    numbers = sizes.select("cluster", F.row_number().over(order).alias("segment"))
    return baskets.join(found.join(numbers, "cluster").select("items", "segment"), "items")


def trip_segments_job(spark: SparkSession, tables: str, out: str | None = None,
                      mode: str = "errorifexists") -> DataFrame:
    """Write each receipt's kind of shopping trip to ``<out>/trips``, and what each kind buys to ``<out>/profiles``."""
    path = out if out is not None else scratch_path(spark, "trip_segments")
    trips = segmented(checkpointed(_attribute_baskets(spark, tables, "department")))
    write_parquet(trips.select("receipt_id", F.col("items").alias("departments"), "segment"),
                  os.path.join(path, "trips"), mode)
    trips = spark.read.parquet(os.path.join(path, "trips"))
    write_parquet(segment_profiles(trips), os.path.join(path, "profiles"), mode)
    return trips


def segment_profiles(trips: DataFrame) -> DataFrame:
    """``segment, n_baskets, department, share``: the share of a segment's baskets that hold each department."""
    names = [r[0] for r in trips.select(F.explode("departments")).distinct().orderBy("col").collect()]
    shares = [x for name in names
              for x in (F.lit(name), F.avg(F.array_contains("departments", name).cast("double")))]
    return trips.groupBy("segment").agg(F.count("*").alias("n_baskets"), F.create_map(*shares).alias("shares")) \
        .select("segment", "n_baskets", F.explode("shares").alias("department", "share"))


# Reference SQL (DuckDB) over the tables registered as views under their names.

NICHE_ITEMSETS_SQL = f"""
WITH {sold_items()},
thresholds AS (
  SELECT 0 AS g, count(DISTINCT basket_id) AS n, greatest(5, (count(DISTINCT basket_id) + 9999) // 10000) AS min_count
  FROM items
), {frequent_itemsets_ctes()},
single AS (SELECT itemset[1] AS item, freq AS n FROM fi WHERE len(itemset) = 1),
tops AS (
  SELECT itemset, freq, support, max(n) AS top
  FROM (SELECT itemset, freq, support, unnest(itemset) AS item FROM fi WHERE len(itemset) > 1) JOIN single USING (item)
  GROUP BY ALL
)
SELECT itemset, freq, support, freq / top AS cohesion FROM tops WHERE 5 * freq >= top
"""

SITUATION_RULES_SQL = """
WITH baskets AS (
  SELECT DISTINCT l.receipt_id, p.category FROM receipt_lines l JOIN products p USING (product_id)
  JOIN receipts r USING (receipt_id) WHERE l.line_status = 'sold' AND p.category IS NOT NULL
), described AS (
  SELECT r.receipt_id, 'format=' || store_format AS f, 'region=' || region AS r, 'channel=' || channel AS c,
         'tender=' || tender AS t, 'weekday=' || isodow(opened_at) AS w
  FROM receipts r LEFT JOIN stores USING (store_id) WHERE receipt_id IN (SELECT receipt_id FROM baskets)
), masks AS (SELECT unnest(range(1, 32)) AS m),
situations AS (
  SELECT receipt_id, list_sort(list_filter([CASE WHEN m & 1 > 0 THEN f END, CASE WHEN m & 2 > 0 THEN r END,
         CASE WHEN m & 4 > 0 THEN c END, CASE WHEN m & 8 > 0 THEN t END, CASE WHEN m & 16 > 0 THEN w END],
         lambda x: x IS NOT NULL)) AS situation, bit_count(m) AS size
  FROM described, masks
), whole AS (SELECT receipt_id, situation FROM situations WHERE len(situation) = size),
n AS (SELECT count(*) AS n FROM described),
n_situation AS (SELECT situation, count(*) AS n_situation FROM whole GROUP BY ALL),
n_category AS (SELECT category, count(*) AS n_category FROM baskets GROUP BY ALL),
counted AS (SELECT situation, category, count(*) AS freq FROM whole JOIN baskets USING (receipt_id) GROUP BY ALL)
SELECT situation, category, freq, freq / n AS support, freq / n_situation AS confidence,
       freq / n_situation / (n_category / n) AS lift
FROM counted JOIN n_situation USING (situation) JOIN n_category USING (category) CROSS JOIN n
WHERE freq >= greatest(2, (3 * n + 999) // 1000)
"""
