"""Itemsets and rules over time: months, weeks, quarters, sliding windows, hold-outs.

A basket's time is the earliest ``scanned_at`` of its sold lines, read as a
UTC instant. Periods are grouping columns, so all periods are mined in the
same Spark jobs at thresholds scaled to each period's number of baskets.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketeer.operators.containment import count_candidates, match_candidates
from basketeer.operators.mining import frequent_itemsets, grouped_frequent_itemsets
from basketeer.operators.rules import derive_rules
from basketeer.operators.windows import sliding_itemsets
from basketeer.plans.mining_sql import (RULES_CTES, frequent_itemsets_ctes, itemsets_sql, rules_sql,
                                        support_thresholds)
from basketeer.plans.receipts import ITEMSET_SUPPORT, RULE_CONFIDENCE, load_sold_baskets
from basketeer.session import checkpointed, scratch_path
from basketeer.sources.tables import table_exists


def utc(spark: SparkSession, ts) -> Column:
    """A timestamp whose wall clock in the session time zone is its UTC time."""
    col = F.col(ts) if isinstance(ts, str) else ts
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.to_utc_timestamp(col, zone)


def utc_instant(text: str) -> Column:
    """A UTC wall-clock time such as ``"2026-04-01 00:00:00"``, comparable with :func:`utc`."""
    return F.to_timestamp(F.lit(text))


def timed_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Sold baskets with ``basket_time`` and ``day`` (its UTC date)."""
    baskets = load_sold_baskets(spark, tables, with_time=True)
    return baskets.withColumn("day", F.to_date(utc(spark, "basket_time")))


# --- monthly ---------------------------------------------------------------

MONTHLY_SCHEMA = T.StructType([
    T.StructField("itemset", T.ArrayType(T.LongType())), T.StructField("freq", T.LongType()),
    T.StructField("support", T.DoubleType()), T.StructField("month", T.StringType())])


def monthly_itemsets(spark: SparkSession, tables: str, months=None,
                     min_support=ITEMSET_SUPPORT, floor: int = 2) -> DataFrame:
    """Each calendar month's frequent itemsets, mined on that month's baskets only."""
    baskets = timed_baskets(spark, tables).withColumn("month", F.date_format("day", "yyyy-MM"))
    if months:
        baskets = baskets.where(F.col("month").isin(list(months)))
    return grouped_frequent_itemsets(baskets, by=["month"], min_support=min_support, floor=floor)


def monthly_itemsets_job(spark: SparkSession, tables: str, out: str | None = None,
                         months=None) -> DataFrame:
    """Write monthly itemsets partitioned by month; rerunning a month replaces only it.

    Dynamic partition overwrite stages new files and swaps each written month
    in at job commit, so a run that stops midway leaves every month as it was
    and a rerun completes it. A month that was written before and has no
    itemsets any more is overwritten with an empty partition.
    """
    path = out if out is not None else scratch_path(spark, "monthly_itemsets")
    result = monthly_itemsets(spark, tables, months)
    emptied = []
    if table_exists(spark, path):
        written = spark.read.schema(MONTHLY_SCHEMA).parquet(path).select("month").distinct()
        written = written.where(F.col("month").isin(list(months))) if months else written
        emptied = [r["month"] for r in written.join(result, "month", "left_anti").collect()]
    (result.select("itemset", "freq", "support", "month").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))
    for month in emptied:
        result.drop("month").limit(0).write.mode("overwrite").parquet(os.path.join(path, f"month={month}"))
    return (spark.read.schema(MONTHLY_SCHEMA).parquet(path)
            .select("month", "itemset", "freq", "support"))


# --- weekly pairs ----------------------------------------------------------

def weekly_pair_trend(spark: SparkSession, tables: str, min_support=ITEMSET_SUPPORT) -> DataFrame:
    """Week-by-week support of every pair frequent over the whole period.

    Weeks start on Monday. Each week with baskets gets a row for every pair,
    zero counts included; the week grid is generated per pair from the first
    to the last week and joined to the weeks that have baskets.
    """
    baskets = timed_baskets(spark, tables).withColumn(
        "week_start", F.to_date(F.date_trunc("week", F.col("day").cast("timestamp"))))
    baskets = baskets.select("week_start", "items").cache()
    pairs = (frequent_itemsets(baskets, min_support=min_support, max_size=2)
             .where(F.size("itemset") == 2).select("itemset").cache())
    weeks = baskets.groupBy("week_start").agg(F.count(F.lit(1)).alias("n_baskets"))
    span = weeks.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi")).first()
    if span["lo"] is None:
        return (weeks.select("week_start").limit(0)
                .select("week_start", F.array().cast("array<bigint>").alias("itemset"),
                        F.lit(0).cast("bigint").alias("freq"),
                        F.lit(0).cast("bigint").alias("n_baskets"),
                        F.lit(0.0).alias("support")))
    grid = pairs.select("itemset", F.explode(F.sequence(
        F.lit(span["lo"]), F.lit(span["hi"]), F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    counts = count_candidates(baskets, pairs, by=["week_start"])
    return (grid.join(weeks, "week_start", "inner")
            .join(counts, ["week_start", "itemset"], "left")
            .select("week_start", "itemset", F.coalesce("freq", F.lit(0).cast("bigint")).alias("freq"),
                    "n_baskets")
            .withColumn("support", F.col("freq") / F.col("n_baskets")))


# --- quarters --------------------------------------------------------------

def rule_drift_between_quarters(spark: SparkSession, tables: str,
                                split="2026-04-01 00:00:00", min_support=ITEMSET_SUPPORT,
                                floor: int = 2, min_confidence=RULE_CONFIDENCE) -> DataFrame:
    """Rules of the first and second quarter side by side; null where absent."""
    baskets = timed_baskets(spark, tables).withColumn(
        "quarter", F.when(utc(spark, "basket_time") < utc_instant(split), "q1").otherwise("q2"))
    itemsets = grouped_frequent_itemsets(baskets, by=["quarter"], min_support=min_support,
                                         floor=floor)
    rules = derive_rules(itemsets, min_confidence, by=["quarter"]).cache()
    keys = ["antecedent", "consequent"]
    q1 = rules.where(F.col("quarter") == "q1").select(
        *keys, F.col("confidence").alias("confidence_q1"), F.col("lift").alias("lift_q1"))
    q2 = rules.where(F.col("quarter") == "q2").select(
        *keys, F.col("confidence").alias("confidence_q2"), F.col("lift").alias("lift_q2"))
    return q1.join(q2, keys, "full_outer").select(
        *keys, "confidence_q1", "lift_q1", "confidence_q2", "lift_q2")


# --- sliding windows -------------------------------------------------------

def sliding_window_rules(spark: SparkSession, tables: str, first=dt.date(2025, 12, 26),
                         last=dt.date(2026, 6, 30), days: int = 7, min_support=0.005,
                         floor: int = 2, min_confidence: float = 0.3) -> DataFrame:
    """Rules per window ``[d, d + days)`` for every UTC midnight ``d`` in range.

    Baskets are counted once per day; windows add up the counts of their days.
    """
    itemsets = sliding_itemsets(timed_baskets(spark, tables), days, first, last, min_support, floor)
    return derive_rules(checkpointed(itemsets), min_confidence, by=["window_start"])


# --- learn on earlier receipts, apply to later ones ----------------------------

def _split(spark: SparkSession, tables: str, split):
    baskets = timed_baskets(spark, tables)
    early = utc(spark, "basket_time") < utc_instant(split)
    return baskets.where(early), baskets.where(~early)


def training_rules(train: DataFrame, min_support=ITEMSET_SUPPORT,
                   min_confidence=RULE_CONFIDENCE) -> DataFrame:
    return derive_rules(frequent_itemsets(train, min_support=min_support), min_confidence)


def basket_completion(spark: SparkSession, tables: str,
                      split="2026-06-01 00:00:00") -> DataFrame:
    """Products to suggest for each later basket, from rules learned on earlier ones.

    A test basket gets the union of the consequents of all rules whose
    antecedent it contains, minus what it already holds. Containment is found
    by prefix growth against the rule antecedents, not by pairing every
    basket with every rule.
    """
    train, test = _split(spark, tables, split)
    rules = training_rules(train)
    by_antecedent = (rules.groupBy(F.col("antecedent").alias("itemset"))
                     .agg(F.array_distinct(F.flatten(F.collect_list("consequent"))).alias("_y")))
    test = test.select("receipt_id", "items")
    hits = match_candidates(test, by_antecedent.select("itemset"), keep=["receipt_id"])
    suggested = (hits.join(by_antecedent, "itemset")
                 .groupBy("receipt_id")
                 .agg(F.array_distinct(F.flatten(F.collect_list("_y"))).alias("_y")))
    return (suggested.join(test, "receipt_id")
            .select("receipt_id", F.array_sort(F.array_except("_y", "items"))
                    .alias("recommendations"))
            .where(F.size("recommendations") > 0))


def rule_holdout_confidence(spark: SparkSession, tables: str,
                            split="2026-06-01 00:00:00") -> DataFrame:
    """How each rule learned on earlier receipts scores on later receipts."""
    train, test = _split(spark, tables, split)
    rules = training_rules(train).select(
        "antecedent", "consequent", F.col("confidence").alias("train_confidence"),
        F.array_sort(F.concat("antecedent", "consequent")).alias("_z")).cache()
    test = test.select("items").cache()
    n_test = test.count()
    sets = (rules.select(F.col("antecedent").alias("itemset"))
            .unionByName(rules.select(F.col("consequent").alias("itemset")))
            .unionByName(rules.select(F.col("_z").alias("itemset"))).distinct())
    counts = count_candidates(test, sets).cache()

    def count_of(col, name):
        return counts.select(F.col("itemset").alias(col), F.col("freq").alias(name))

    joined = (rules.join(count_of("antecedent", "test_antecedent"), "antecedent", "left")
              .join(count_of("_z", "test_freq"), "_z", "left")
              .join(count_of("consequent", "_ny"), "consequent", "left"))
    conf = F.when(F.col("test_antecedent") > 0, F.col("test_freq") / F.col("test_antecedent"))
    y_share = F.when(F.lit(n_test) > 0, F.col("_ny") / F.lit(max(n_test, 1)))
    return joined.select(
        "antecedent", "consequent", "train_confidence",
        F.coalesce("test_antecedent", F.lit(0).cast("bigint")).alias("test_antecedent"),
        F.coalesce("test_freq", F.lit(0).cast("bigint")).alias("test_freq"),
        conf.alias("test_confidence"),
        F.when(y_share > 0, conf / y_share).alias("test_lift"))


# Reference SQL (DuckDB, time zone UTC) over the tables registered as views.

_TIMED = """sold AS (
  SELECT receipt_id, product_id, min(scanned_at) OVER (PARTITION BY receipt_id) AS t
  FROM receipt_lines WHERE line_status = 'sold' AND product_id IS NOT NULL
)"""

MONTHLY_ITEMSETS_SQL = itemsets_sql(
    _TIMED + """, items AS (
  SELECT DISTINCT strftime(t, '%Y-%m') AS g, receipt_id AS basket_id, product_id AS item FROM sold
),\n""" + support_thresholds(3, 1000, floor=2), group_as="month")

QUARTER_RULES_SQL = rules_sql(
    _TIMED + """, items AS (
  SELECT DISTINCT CASE WHEN t < TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 'q1' ELSE 'q2' END AS g,
         receipt_id AS basket_id, product_id AS item FROM sold
),\n""" + support_thresholds(3, 1000, floor=2), "0.2", group_as="quarter")

RULE_DRIFT_SQL = f"""
WITH r AS ({QUARTER_RULES_SQL}),
q1 AS (SELECT * FROM r WHERE quarter = 'q1'), q2 AS (SELECT * FROM r WHERE quarter = 'q2')
SELECT coalesce(q1.antecedent, q2.antecedent) AS antecedent,
       coalesce(q1.consequent, q2.consequent) AS consequent,
       q1.confidence AS confidence_q1, q1.lift AS lift_q1,
       q2.confidence AS confidence_q2, q2.lift AS lift_q2
FROM q1 FULL OUTER JOIN q2 ON q1.antecedent = q2.antecedent AND q1.consequent = q2.consequent
"""

SLIDING_WINDOW_RULES_SQL = rules_sql(
    _TIMED + """, items AS (
  SELECT DISTINCT CAST(w AS DATE) AS g, receipt_id AS basket_id, product_id AS item
  FROM sold, unnest(generate_series(CAST(t AS DATE) - INTERVAL 6 DAY, CAST(t AS DATE),
                                    INTERVAL 1 DAY)) AS u(w)
  WHERE CAST(w AS DATE) BETWEEN DATE '2025-12-26' AND DATE '2026-06-30'
),\n""" + support_thresholds(5, 1000, floor=2), "0.3", group_as="window_start")



_SOLD_ITEMS = _TIMED + """, items AS (
  SELECT DISTINCT 0 AS g, receipt_id AS basket_id, product_id AS item FROM sold
)"""

WEEKLY_PAIRS_SQL = f"""
WITH {_SOLD_ITEMS},
{support_thresholds(3, 1000)},
{frequent_itemsets_ctes(max_size=2)},
weeks AS (SELECT DISTINCT receipt_id, CAST(date_trunc('week', t) AS DATE) AS week_start FROM sold),
week_n AS (SELECT week_start, count(*) AS n_baskets FROM weeks GROUP BY 1),
pairs AS (SELECT itemset FROM fi WHERE len(itemset) = 2),
baskets AS (SELECT basket_id AS receipt_id, list(item) AS items FROM items GROUP BY 1),
counts AS (
  SELECT w.week_start, p.itemset, count(*) AS freq
  FROM pairs p JOIN baskets b ON list_has_all(b.items, p.itemset) JOIN weeks w USING (receipt_id)
  GROUP BY 1, 2)
SELECT n.week_start, p.itemset, coalesce(c.freq, 0) AS freq, n.n_baskets,
       coalesce(c.freq, 0) / n.n_baskets AS support
FROM week_n n CROSS JOIN pairs p
LEFT JOIN counts c ON c.week_start = n.week_start AND c.itemset = p.itemset
"""

_TRAIN_RULES = f"""{_TIMED}, items AS (
  SELECT DISTINCT 0 AS g, receipt_id AS basket_id, product_id AS item FROM sold
  WHERE t < TIMESTAMPTZ '2026-06-01 00:00:00+00'
),
{support_thresholds(3, 1000)},
{frequent_itemsets_ctes()},
{RULES_CTES},
train_rules AS (SELECT * FROM scored WHERE confidence >= 0.2),
test AS (
  SELECT receipt_id, list(DISTINCT product_id) AS items FROM sold
  WHERE t >= TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY receipt_id
)"""

COMPLETION_SQL = f"""
WITH {_TRAIN_RULES},
hits AS (
  SELECT t.receipt_id, t.items, unnest(r.consequent) AS p
  FROM test t JOIN train_rules r ON list_has_all(t.items, r.antecedent)
)
SELECT receipt_id, list_sort(list_distinct(list(p))) AS recommendations
FROM hits WHERE NOT list_contains(items, p) GROUP BY receipt_id
"""

HOLDOUT_SQL = f"""
WITH {_TRAIN_RULES},
n AS (SELECT count(*) AS n FROM test),
scored_test AS (
  SELECT r.antecedent, r.consequent, r.confidence AS train_confidence,
         (SELECT count(*) FROM test WHERE list_has_all(items, r.antecedent)) AS test_antecedent,
         (SELECT count(*) FROM test WHERE list_has_all(items, r.antecedent)
                                      AND list_has_all(items, r.consequent)) AS test_freq,
         (SELECT count(*) FROM test WHERE list_has_all(items, r.consequent)) AS ny
  FROM train_rules r)
SELECT antecedent, consequent, train_confidence, test_antecedent, test_freq,
       CASE WHEN test_antecedent > 0 THEN test_freq / test_antecedent END AS test_confidence,
       CASE WHEN test_antecedent > 0 AND ny > 0
            THEN (test_freq / test_antecedent) / (ny / (SELECT n FROM n)) END AS test_lift
FROM scored_test
"""
