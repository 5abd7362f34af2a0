"""Item pairs that meet in fewer baskets than chance would give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketeer.operators.mining import prepare_baskets, semi_join
from basketeer.session import checkpointed

BLOCK = 1000
WIDE = "decimal(38,0)"


def _expected_often(counts: DataFrame, least: int) -> DataFrame:
    """Pairs ``a < b`` of ``counts`` (item, n) with ``n_a * n_b >= least``.

    Items are filed by the number of bits of their count, in blocks of about ``BLOCK`` items. Each item only
    meets the blocks whose counts are high enough for it, so rare items meet few others.
    """
    filed = checkpointed(counts.select("item", "n", F.length(F.bin("n")).alias("bits")))
    sizes = filed.groupBy("bits").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).collect()
    blocks = F.array(*[F.struct(F.lit(r["bits"]).alias("bits"), F.lit(r["blocks"]).alias("blocks")) for r in sizes])
    # two counts of x and y bits have a product below 2 ** (x + y)
    high = F.filter(blocks, lambda file: F.col("bits") + file["bits"] >= least.bit_length())
    places = F.flatten(F.transform(high, lambda file: F.transform(
        F.sequence(F.lit(1), file["blocks"]), lambda k: F.struct(file["bits"].alias("bits"), k.alias("block")))))
    low = filed.select(F.col("item").alias("a"), F.col("n").alias("n_a"), F.explode(places).alias("place"))
    block = F.element_at(F.create_map(*[F.lit(x) for r in sizes for x in (r["bits"], r["blocks"])]), F.col("bits"))
    own = F.struct("bits", (F.pmod(F.xxhash64("item"), block) + 1).cast("int").alias("block"))
    return low.join(filed.select(F.col("item").alias("b"), F.col("n").alias("n_b"), own.alias("place")), "place") \
        .where((F.col("a") < F.col("b")) & (F.col("n_a").cast(WIDE) * F.col("n_b") >= F.lit(least).cast(WIDE))) \
        .drop("place")


def rarely_joint_pairs(baskets: DataFrame, min_expected: int = 10, at_most: int = 2) -> DataFrame:
    """Pairs expected together in ``min_expected`` baskets that meet in one ``at_most``-th of that or less.

    Gives ``a, b, n_both, expected, lift`` with ``a < b`` and ``expected = n_a * n_b / N``. Pairs that never meet
    count too: the candidates come from the counts of single items, not from the baskets.
    """
    clean = prepare_baskets(baskets)
    n = clean.count()
    counts = clean.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    if not n:
        return counts.selectExpr("item AS a", "item AS b", "n AS n_both", "0D AS expected", "0D AS lift")
    pairs = checkpointed(_expected_often(counts, min_expected * n))
    items = checkpointed(pairs.select(F.col("a").alias("item")).union(pairs.select("b")).distinct())
    some = semi_join(clean.select("_bid", F.explode("items").alias("item")), items, ["item"], items.count()) \
        .groupBy("_bid").agg(F.array_sort(F.collect_list("item")).alias("items"))
    met = some.select("items", F.posexplode("items").alias("at", "a")) \
        .select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b")) \
        .groupBy("a", "b").agg(F.count("*").alias("n_both"))
    product = F.col("n_a").cast(WIDE) * F.col("n_b")
    return pairs.join(met, ["a", "b"], "left").withColumn("n_both", F.coalesce("n_both", F.lit(0))) \
        .where(F.col("n_both").cast(WIDE) * F.lit(at_most * n) <= product) \
        .withColumn("expected", product.cast("double") / n) \
        .select("a", "b", "n_both", "expected", (F.col("n_both") / F.col("expected")).alias("lift"))
