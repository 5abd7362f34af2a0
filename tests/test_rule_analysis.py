"""Valuable itemsets, significance, consequent levels and the closed basis, against enumeration of small baskets."""

import itertools
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from math import comb

import numpy as np
import pytest

from basketeer.operators.condensed import closed_rule_basis
from basketeer.operators.mining import frequent_itemsets
from basketeer.operators.rules import derive_rules, rules_by_consequent_level
from basketeer.operators.significance import benjamini_hochberg, fisher_tail, rule_chances
from basketeer.operators.valuable import valuable_itemsets


def subsets(items, smallest=1):
    return itertools.chain.from_iterable(itertools.combinations(sorted(items), k) for k in range(smallest, len(items) + 1))


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(2)
    return [set(rng.choices(range(1, 9), weights=[9, 7, 5, 4, 3, 2, 2, 1], k=rng.randint(1, 7))) for _ in range(120)]


@pytest.fixture(scope="module")
def itemsets(spark, baskets):
    frame = spark.createDataFrame([(sorted(b),) for b in baskets], "items array<long>")
    return frequent_itemsets(frame, min_count=4).cache()


def test_values_equal_enumeration(spark, baskets):
    rng = random.Random(6)
    rows = [(n, item, Decimal(rng.choice([0, 5, 199, 1999, 100000])) / 100) for n, b in enumerate(baskets) for item in b]
    price = {(n, item): value for n, item, value in rows}
    freq, value = defaultdict(int), defaultdict(Decimal)
    for n, basket in enumerate(baskets):
        for z in subsets(basket, 2):
            freq[z] += 1
            value[z] += sum(price[n, item] for item in z)
    total = sum(price.values())
    frame = spark.createDataFrame(rows, "basket_id long, item long, value decimal(10,2)")
    for support, share in [(0.001, 0.001), (0.02, 0.1)]:
        found = {tuple(r["itemset"]): (r["freq"], r["value"]) for r in valuable_itemsets(frame, support, share).collect()}
        least = max(2, -(-Fraction(str(support)) * len(baskets) // 1))
        assert found == {z: (n, value[z]) for z, n in freq.items()
                         if n >= least and Fraction(value[z]) >= Fraction(str(share)) * Fraction(total)}
        bare = [z for z in found if len(z) > 2 and any(y not in found for y in itertools.combinations(z, len(z) - 1))]
    assert bare  # sets that earn enough although a subset does not
    assert valuable_itemsets(frame.limit(0), 0.001, 0.001).collect() == []
    assert valuable_itemsets(frame.selectExpr("basket_id", "item", "value * 0 AS value"), 0.001, 0.001).collect() == []


def exact_tail(both, a, b, n):
    return Fraction(sum(comb(a, x) * comb(n - a, b - x) for x in range(both, min(a, b) + 1)), comb(n, b))


def test_tails_match_exact_fractions():
    rng, cases = random.Random(7), []
    for _ in range(400):
        n = rng.choice([1, 2, 7, 40, 900, 3000])
        a, b = rng.randint(1, n), rng.randint(1, n)
        cases.append((rng.randint(max(0, a + b - n), min(a, b)), a, b, n))
    found = fisher_tail(*np.array(cases).T)
    for case, p in zip(cases, found):
        exact = exact_tail(*case)
        assert (p == 0 and exact < Fraction(1, 10 ** 299)) or abs(Fraction(p) / exact - 1) < 1e-9, case
    swapped = np.array(cases)[:, [0, 2, 1, 3]]
    assert (fisher_tail(*swapped.T) == found).all()


def test_rule_is_as_doubtful_as_its_most_doubtful_item(baskets, itemsets):
    count = lambda items: sum(items <= b for b in baskets)
    rules = rule_chances(derive_rules(itemsets, 0.3), itemsets).collect()
    assert any(len(r["antecedent"]) > 1 for r in rules)
    for r in rules:
        x, y = set(r["antecedent"]), set(r["consequent"])
        worst = max(exact_tail(count(x | y), count(x), count(x - {i} | y), count(x - {i})) for i in x)
        assert r["p_value"] == pytest.approx(float(worst), rel=1e-9)


def test_cut_off_counts_ties_and_partitions(spark):
    rng = random.Random(8)
    for values in ([rng.choice([0.0, 1e-5, 0.004, 0.011, 0.02, 0.03, 0.2, 0.9]) for _ in range(300)], [0.9, 0.5], []):
        upto = {p: sum(q <= p for q in values) for p in values}
        cut = max((p for p in values if p <= 0.05 * upto[p] / len(values)), default=-1)
        kept = benjamini_hochberg(spark.createDataFrame([(p,) for p in values], "p_value double").repartition(5))
        assert sorted(r[0] for r in kept.collect()) == sorted(p for p in values if p <= cut)


@pytest.mark.parametrize("confidence", [0.2, 0.6, 1.0])
def test_consequent_levels_give_the_same_rules(itemsets, confidence):
    rows = lambda df: sorted((tuple(r["antecedent"]), tuple(r["consequent"]), *r[2:]) for r in df.collect())
    assert rows(rules_by_consequent_level(itemsets, confidence)) == rows(derive_rules(itemsets, confidence))


def test_wide_itemsets_split_only_where_items_follow_confidently(spark):
    # smaller subsets are left out: there are 2^40 of them, and no confident rule starts from one
    wide = list(range(40))
    rests = [(wide[:i] + wide[i + 1:], 2 if i == 7 else 10, 0.0) for i in wide]
    itemsets = spark.createDataFrame([(wide, 2, 0.02), ([7], 20, 0.2), *rests], "itemset array<long>, freq long, support double")
    assert [tuple(r) for r in derive_rules(itemsets, 0.5).collect()] == [(rests[7][0], [7], 2, 0.02, 1.0, pytest.approx(5.0))]


def test_other_confidences_follow_from_the_basis(spark, baskets):
    twins = [b | {20} if 1 in b else b for b in baskets]  # 1 and 20 always come together
    frame = spark.createDataFrame([(sorted(b),) for b in twins], "items array<long>")
    found = frequent_itemsets(frame, min_count=5).cache()
    freq = {frozenset(r["itemset"]): r["freq"] for r in found.collect()}
    closure = {x: max((z for z in freq if x <= z and freq[z] == freq[x]), key=len) for x in freq}
    basis = set()
    for x in freq:
        if any(y < x and freq[y] == freq[x] for y in freq):
            continue
        above = {z for z in set(closure.values()) if closure[x] < z}
        for z in [closure[x], *(z for z in above if not any(y < z for y in above) and freq[z] / freq[x] >= 0.2)]:
            if z != x:
                basis.add((tuple(sorted(x)), tuple(sorted(z - x))))
    rules = {(tuple(r["antecedent"]), tuple(r["consequent"])): r for r in derive_rules(found, 0.2).collect()}
    rows = closed_rule_basis(found, 0.2).collect()
    assert {(tuple(r["antecedent"]), tuple(r["consequent"])) for r in rows} == basis and len(rows) == len(basis)
    assert all(rules[tuple(r["antecedent"]), tuple(r["consequent"])] == r for r in rows)
    assert len(rows) < len(rules)
