"""Mining in blocks: results must not depend on how many blocks the baskets are dealt to."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from basketeer.operators import mining
from basketeer.operators.rules import derive_rules
from tests.test_mining import as_dict, brute_force


@pytest.fixture(scope="module")
def made_up():
    """Baskets made up for these tests: a few common items and some rare ones."""
    rng = random.Random(7)
    return [sorted({min(int(rng.expovariate(0.25)), 14) for _ in range(rng.randint(1, 9))}) for _ in range(160)]


@pytest.mark.parametrize("shared_out", [1, 500])
@pytest.mark.parametrize("words", [False, True])
def test_blocks_do_not_change_the_itemsets(spark, monkeypatch, made_up, shared_out, words):
    monkeypatch.setattr(mining, "BLOCK_BASKETS", 30)
    monkeypatch.setattr(mining, "SHARED_OUT", shared_out)
    baskets = [[chr(97 + i) for i in b] for b in made_up] if words else made_up
    df = spark.createDataFrame([(b,) for b in baskets], f"items array<{'string' if words else 'bigint'}>")
    assert as_dict(mining.frequent_itemsets(df, min_count=12)) == brute_force(baskets, 12)
    assert as_dict(mining.frequent_itemsets(df, min_count=12, max_size=2)) == brute_force(baskets, 12, 2)


@pytest.mark.parametrize("shared_out", [1, 500])
def test_items_kept_apart_share_no_itemset(spark, monkeypatch, made_up, shared_out):
    monkeypatch.setattr(mining, "BLOCK_BASKETS", 30)
    monkeypatch.setattr(mining, "SHARED_OUT", shared_out)
    df = spark.createDataFrame([(b,) for b in made_up], "items array<bigint>")
    pairs = spark.createDataFrame([([0, 1],), ([2, 5],), ([3, 99],)], "itemset array<bigint>")
    expected = {s: n for s, n in brute_force(made_up, 8).items() if not {0, 1} <= set(s) and not {2, 5} <= set(s)}
    assert as_dict(mining.frequent_itemsets(df, min_count=8, exclude_pairs=pairs)) == expected


def test_groups_of_either_kind_are_mined_together(spark, monkeypatch, made_up):
    monkeypatch.setattr(mining, "BLOCK_BASKETS", 30)
    monkeypatch.setattr(mining, "SHARED_OUT", 10)
    df = spark.createDataFrame([(g, b) for g in "xy" for b in made_up], "g string, items array<bigint>")
    thresholds = spark.createDataFrame([("x", 10), ("y", 20)], "g string, min_count bigint")
    found = mining.grouped_frequent_itemsets(df, "g", thresholds=thresholds)
    assert as_dict(found.where(F.col("g") == "x")) == brute_force(made_up, 10)
    assert as_dict(found.where(F.col("g") == "y")) == brute_force(made_up, 20)


def test_rules_from_itemsets_of_blocks(spark, monkeypatch, made_up):
    monkeypatch.setattr(mining, "BLOCK_BASKETS", 30)
    df = spark.createDataFrame([(b,) for b in made_up], "items array<bigint>")
    counts = brute_force(made_up, 12)
    expected = {(x, tuple(i for i in z if i not in x)): n / counts[x] for z, n in counts.items()
                for size in range(1, len(z)) for x in itertools.combinations(z, size) if n / counts[x] >= 0.5}
    rules = derive_rules(mining.frequent_itemsets(df, min_count=12), 0.5).collect()
    assert {(tuple(r["antecedent"]), tuple(r["consequent"])): r["confidence"] for r in rules} == expected
