"""Which rules chance does not explain.

Each item of an antecedent is put to a one-sided Fisher exact test: among the baskets
that hold the rest of the antecedent, do the item and the consequent meet more often
than independence allows? A rule is as doubtful as its most doubtful item (Webb, 2007).
The Benjamini-Hochberg procedure then bounds the share of false rules among those kept.
"""

from __future__ import annotations

from math import lgamma, log, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketeer.session import checkpointed

LOG_SMALLEST = -300 * log(10)
STIRLING_ERRORS = np.array([0.0] + [lgamma(n + 1) - (n + 0.5) * log(n) + n - 0.5 * log(2 * pi) for n in range(1, 17)])


def _stirling_error(n: np.ndarray) -> np.ndarray:
    """``log(n!)`` less Stirling's approximation."""
    m = np.maximum(n, 1.0)
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / m ** 2) / m ** 2) / m ** 2) / m
    return np.where(n > 16, series, STIRLING_ERRORS[np.minimum(n, 16).astype(int)])


def _deviance(x: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """``x log(x / mean) + mean - x``, also where both are nearly equal."""
    v = (x - mean) / (x + mean)
    near = x * 0.0
    power = 2 * x * v
    for k in range(1, 12):
        power = power * v * v
        near += power / (2 * k + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        far = np.where(x > 0, x * np.log(x / mean), 0.0) + mean - x
    return np.where(np.abs(v) < 0.1, (x - mean) * v + near, far)


def _log_binomial(x: np.ndarray, n: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Log probability of ``x`` successes in ``n`` trials, by Loader's saddle-point expansion (2000)."""
    with np.errstate(divide="ignore", invalid="ignore"):
        inside = _stirling_error(n) - _stirling_error(x) - _stirling_error(n - x) \
            - _deviance(x, n * p) - _deviance(n - x, n * (1 - p)) + 0.5 * np.log(n / (2 * pi * x * (n - x)))
        return np.where(x == 0, n * np.log1p(-p), np.where(x == n, n * np.log(p), inside))


def fisher_tail(both: np.ndarray, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Probability that ``a`` and ``b`` of ``n`` baskets have at least ``both`` in common by chance.

    Symmetric in ``a`` and ``b`` to the last digit. 0 below 1e-300.
    """
    a, b = np.minimum(a, b).astype(float), np.maximum(a, b).astype(float)
    both, n = both.astype(float), n.astype(float)
    certain = (both <= np.maximum(a + b - n, 0)) | (b == n)
    upper = both > a * b / n  # else the other tail is the shorter one
    at = np.where(certain, a, np.where(upper, both, both - 1))
    share = np.where(certain, 0.5, b / n)
    log_at = _log_binomial(at, a, share) + _log_binomial(b - at, n - a, share) - _log_binomial(b, n, share)
    total, term, x = np.ones(len(at)), np.where(certain, 0.0, 1.0), at.copy()
    while (term > total * 1e-17).any():
        with np.errstate(divide="ignore", invalid="ignore"):
            rise = (a - x) * (b - x) / ((x + 1) * (n - a - b + x + 1))
            fall = x * (n - a - b + x) / ((a - x + 1) * (b - x + 1))
        term = np.where(term > 0, term * np.where(upper, rise, fall), 0.0)
        total += term
        x += np.where(upper, 1, -1)
    log_tail = log_at + np.log(total)
    tail = np.where(log_tail < LOG_SMALLEST, 0.0, np.exp(np.minimum(log_tail, 0.0)))
    return np.where(certain, 1.0, np.where(upper, tail, 1 - tail))


def rule_chances(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    """``rules`` with ``p_value``, the largest chance over the items of the antecedent.

    ``itemsets`` are those that the rules were derived from, with all their subsets.
    """
    def count_of(column: str, name: str) -> DataFrame:
        return itemsets.select(F.col("itemset").alias(column), F.col("freq").alias(name))

    tested = rules.select("antecedent", "consequent", F.col("freq").alias("both"),
                          F.round(F.col("freq") / F.col("support")).cast("long").alias("baskets"),
                          F.explode("antecedent").alias("item")) \
        .withColumn("rest", F.array_remove("antecedent", F.col("item"))) \
        .withColumn("others", F.array_sort(F.concat("rest", "consequent"))) \
        .join(count_of("antecedent", "a"), "antecedent").join(count_of("others", "b"), "others") \
        .join(count_of("rest", "n"), "rest", "left")

    @F.pandas_udf("double")
    def chance(both: pd.Series, a: pd.Series, b: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series(fisher_tail(*(c.to_numpy() for c in (both, a, b, n))))

    worst = tested.withColumn("chance", chance("both", "a", "b", F.coalesce("n", "baskets"))) \
        .groupBy("antecedent", "consequent").agg(F.max("chance").alias("p_value"))
    return rules.join(worst, ["antecedent", "consequent"])


def benjamini_hochberg(rows: DataFrame, p_value: str = "p_value", rate: float = 0.05) -> DataFrame:
    """The rows up to the largest p-value that is at most ``rate`` times the share of rows up to it.

    Distinct p-values are sorted over the cluster and counted within their partition; a table of one row per
    partition adds what comes before.
    """
    n = rows.count()
    sorted_counts = checkpointed(rows.groupBy(F.col(p_value).alias("p")).count().orderBy("p")
                                 .withColumn("part", F.spark_partition_id()))
    before = sorted_counts.groupBy("part").agg(F.sum("count").alias("rows")).select("part", F.coalesce(F.sum("rows").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    upto = F.col("before") + F.sum("count").over(Window.partitionBy("part").orderBy("p"))
    cut = sorted_counts.join(F.broadcast(before), "part").select("p", upto.alias("upto")) \
        .where(F.col("p") <= rate * F.col("upto") / F.lit(max(n, 1))).agg(F.max("p")).first()[0]
    return rows.where(F.lit(False) if cut is None else F.col(p_value) <= cut)
