"""Frequent itemsets, SON stages, containment counts and rules on small baskets."""

import itertools
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketeer.operators.baskets import text_baskets, to_baskets
from basketeer.operators.condensed import closed_itemsets, maximal_itemsets
from basketeer.operators.containment import count_candidates, match_candidates
from basketeer.operators.mining import frequent_itemsets, grouped_frequent_itemsets
from basketeer.operators.rules import derive_rules
from basketeer.operators.son import (chunk_thresholds, distinct_candidates, local_itemsets,
                                     merge_counts)

SHOP_LINES = ["bread milk", "bread butter jam", "milk butter bread", "milk tea",
              "bread milk butter jam", "tea tea milk", "", "bread butter", "jam tea"]


def shop(spark):
    df = spark.createDataFrame(list(enumerate(SHOP_LINES)), "basket_id long, line string")
    return text_baskets(df, keep=["basket_id"])


def as_dict(df):
    return {tuple(r["itemset"]): r["freq"] for r in df.collect()}


def brute_force(baskets, min_count, max_size=None):
    counts = Counter()
    for items in baskets:
        items = sorted(set(i for i in items if i is not None))
        top = len(items) if max_size is None else min(max_size, len(items))
        for k in range(1, top + 1):
            counts.update(itertools.combinations(items, k))
    return {s: c for s, c in counts.items() if c >= min_count}


EXPECTED_SHOP = {
    ("bread",): 5, ("milk",): 5, ("butter",): 4, ("bread", "butter"): 4, ("jam",): 3,
    ("tea",): 3, ("bread", "milk"): 3, ("bread", "jam"): 2, ("butter", "jam"): 2,
    ("butter", "milk"): 2, ("milk", "tea"): 2, ("bread", "butter", "jam"): 2,
    ("bread", "butter", "milk"): 2,
}


@pytest.mark.parametrize("method", ["apriori", "son", "fpgrowth"])
def test_shop_itemsets_all_methods(spark, method):
    result = frequent_itemsets(shop(spark), min_count=2, method=method)
    assert as_dict(result) == EXPECTED_SHOP
    supports = {tuple(r["itemset"]): r["support"] for r in result.collect()}
    assert supports[("bread",)] == pytest.approx(5 / 8)


def test_shop_rules(spark):
    rules = derive_rules(frequent_itemsets(shop(spark), min_count=2), 2 / 3)
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])): (r["freq"], r["confidence"], r["lift"])
           for r in rules.collect()}
    expected = {
        (("bread",), ("butter",)): (4, 4 / 5, 8 / 5), (("butter",), ("bread",)): (4, 1, 8 / 5),
        (("jam",), ("bread",)): (2, 2 / 3, 16 / 15), (("jam",), ("butter",)): (2, 2 / 3, 4 / 3),
        (("jam",), ("bread", "butter")): (2, 2 / 3, 4 / 3), (("tea",), ("milk",)): (2, 2 / 3, 16 / 15),
        (("bread", "jam"), ("butter",)): (2, 1, 2), (("bread", "milk"), ("butter",)): (2, 2 / 3, 4 / 3),
        (("butter", "jam"), ("bread",)): (2, 1, 8 / 5), (("butter", "milk"), ("bread",)): (2, 1, 8 / 5),
    }
    assert got.keys() == expected.keys()
    for key, (freq, conf, lift) in expected.items():
        assert got[key][0] == freq
        assert got[key][1] == pytest.approx(conf)
        assert got[key][2] == pytest.approx(lift)


def test_support_threshold_is_exact(spark):
    df = spark.createDataFrame([(["a"],)] * 7 + [(["b"],)] * 93, "items array<string>")
    assert as_dict(frequent_itemsets(df, min_support=0.07)) == {("a",): 7, ("b",): 93}


def test_dirty_baskets(spark):
    df = spark.createDataFrame([(["b", None, "a", "b"],), ([],), (None,)], "items array<string>")
    result = frequent_itemsets(df, min_count=1)
    assert as_dict(result) == {("a",): 1, ("b",): 1, ("a", "b"): 1}
    assert {r["support"] for r in result.collect()} == {1.0}


def test_integer_items_sort_numerically(spark):
    df = spark.createDataFrame([([9, 10],), ([10, 9],), ([10],)], "items array<long>")
    assert as_dict(frequent_itemsets(df, min_count=2)) == {(9,): 2, (10,): 3, (9, 10): 2}


def test_max_size_and_empty_results(spark):
    assert set(as_dict(frequent_itemsets(shop(spark), min_count=2, max_size=1))) == {
        k for k in EXPECTED_SHOP if len(k) == 1}
    assert frequent_itemsets(shop(spark), min_count=99).count() == 0
    with pytest.raises(ValueError):
        frequent_itemsets(shop(spark), min_count=2, min_support=0.1)


def test_to_baskets_groups_and_drops_nulls(spark):
    df = spark.createDataFrame([(1, "x"), (1, "y"), (1, "x"), (2, None), (None, "z")],
                               "id long, item string")
    rows = {r["basket_id"]: r["items"] for r in to_baskets(df, "id", "item").collect()}
    assert rows == {1: ["x", "y"]}


def chunked_shop(spark):
    chunk = F.when(F.col("basket_id") < 5, 0).otherwise(1)
    return shop(spark).withColumn("chunk", chunk.cast("int"))


def test_son_stages(spark):
    chunked = chunked_shop(spark)
    thresholds = chunk_thresholds(chunked, 3, 8)
    rows = {r["chunk"]: (r["n_baskets"], r["share"], r["local_min_count"])
            for r in thresholds.collect()}
    assert rows == {0: (5, 5 / 8, 2), 1: (3, 3 / 8, 2)}
    local = local_itemsets(chunked, thresholds)
    by_chunk = {c: {tuple(r["itemset"]) for r in local.where(F.col("chunk") == c).collect()}
                for c in (0, 1)}
    assert by_chunk[0] == {k for k in EXPECTED_SHOP if "tea" not in k}
    assert by_chunk[1] == {("tea",)}
    candidates = distinct_candidates(local)
    assert candidates.count() == 12
    partials = count_candidates(chunked, candidates, by=["chunk"])
    per = {(r["chunk"], tuple(r["itemset"])): r["freq"] for r in partials.collect()}
    assert (per[(0, ("jam",))], per[(1, ("jam",))]) == (2, 1)
    assert (per[(0, ("tea",))], per[(1, ("tea",))]) == (1, 2)
    merged = as_dict(merge_counts(partials, 3, 8))
    assert merged == {k: v for k, v in EXPECTED_SHOP.items() if v >= 3}


def test_null_chunk_is_an_error(spark):
    chunked = chunked_shop(spark).withColumn(
        "chunk", F.when(F.col("chunk") == 1, F.lit(None)).otherwise(F.col("chunk")))
    with pytest.raises(Exception, match="null"):
        chunk_thresholds(chunked, 3, 8).collect()


def test_candidates_without_their_prefixes(spark):
    cands = spark.createDataFrame([(["bread", "butter", "jam"],), (["jam", "tea"],),
                                   (["bread", "tea"],), (["salt"],)], "itemset array<string>")
    got = as_dict(count_candidates(shop(spark), cands))
    assert got == {("bread", "butter", "jam"): 2, ("jam", "tea"): 1, ("bread", "tea"): 0,
                   ("salt",): 0}


def test_unsorted_baskets_are_counted(spark):
    baskets = spark.createDataFrame([(["b", "a"],), (["a", "b"],)], "items array<string>")
    cands = spark.createDataFrame([(["b", "a"],)], "itemset array<string>")
    assert as_dict(count_candidates(baskets, cands)) == {("a", "b"): 2}


def test_match_candidates_lists_each_contained_candidate(spark):
    baskets = shop(spark)
    cands = spark.createDataFrame([(["jam"],), (["bread", "jam"],)], "itemset array<string>")
    hits = match_candidates(baskets, cands, keep=["basket_id"])
    assert sorted((r["basket_id"], tuple(r["itemset"])) for r in hits.collect()) == [
        (1, ("bread", "jam")), (1, ("jam",)), (4, ("bread", "jam")), (4, ("jam",)), (8, ("jam",))]


def test_grouped_mining_uses_each_groups_threshold(spark):
    rows = [("s1", ["a", "b"])] * 3 + [("s1", ["c"])] + [("s2", ["a"])] * 2 + [("s2", ["b"])]
    df = spark.createDataFrame(rows, "store string, items array<string>")
    got = grouped_frequent_itemsets(df, by=["store"], min_support=0.5, floor=2)
    found = {(r["store"], tuple(r["itemset"])): (r["freq"], r["support"]) for r in got.collect()}
    assert found == {("s1", ("a",)): (3, 0.75), ("s1", ("b",)): (3, 0.75),
                     ("s1", ("a", "b")): (3, 0.75), ("s2", ("a",)): (2, 2 / 3)}


def test_closed_and_maximal(spark):
    fi = frequent_itemsets(shop(spark), min_count=2)
    closed = as_dict(closed_itemsets(fi))
    maximal = as_dict(maximal_itemsets(fi))
    for itemset, freq in EXPECTED_SHOP.items():
        supersets = [s for s in EXPECTED_SHOP if set(itemset) < set(s)]
        assert (itemset in closed) == all(EXPECTED_SHOP[s] != freq for s in supersets)
        assert (itemset in maximal) == (not supersets)


baskets_strategy = st.lists(st.lists(st.sampled_from("abcdefg"), min_size=0, max_size=6),
                            min_size=1, max_size=25)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(baskets=baskets_strategy, min_count=st.integers(min_value=1, max_value=4))
def test_methods_agree_with_brute_force(spark, baskets, min_count):
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    expected = brute_force(baskets, min_count)
    for method in ("apriori", "son", "fpgrowth"):
        assert as_dict(frequent_itemsets(df, min_count=min_count, method=method)) == expected


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(baskets=baskets_strategy)
def test_rules_follow_their_definition(spark, baskets):
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    fi = frequent_itemsets(df, min_count=2)
    freq = as_dict(fi)
    n = sum(1 for b in baskets if any(i is not None for i in b))
    rules = derive_rules(fi, 0.5).collect()
    expected = set()
    for z, fz in freq.items():
        for k in range(1, len(z)):
            for x in itertools.combinations(z, k):
                y = tuple(i for i in z if i not in x)
                if Fraction(fz, freq[x]) >= Fraction(1, 2):
                    expected.add((x, y))
    assert {(tuple(r["antecedent"]), tuple(r["consequent"])) for r in rules} == expected
    for r in rules:
        z = tuple(sorted(r["antecedent"] + r["consequent"]))
        y = tuple(r["consequent"])
        assert r["lift"] == pytest.approx(freq[z] / freq[tuple(r["antecedent"])] / (freq[y] / n))
