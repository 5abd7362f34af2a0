"""Itemsets kept current batch by batch, against counting every set of every basket."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from math import ceil

from basketeer.streaming import incremental

ITEMS = "receipt_id long, product_id long"


def enumerated(pairs, share):
    baskets = defaultdict(set)
    for receipt, product in pairs:
        baskets[receipt].add(product)
    least = max(2, ceil(Fraction(share) * len(baskets)))
    found = Counter(c for b in baskets.values() for k in range(1, len(b) + 1) for c in combinations(sorted(b), k))
    return {s: n for s, n in found.items() if n >= least}


def test_every_batch_equals_mining_all_baskets(spark, monkeypatch):
    mined = []
    monkeypatch.setattr(incremental, "mined_sets", lambda *a, real=incremental.mined_sets: mined.append(1) or real(*a))
    random.seed(5)
    # made-up baskets: the favourite products change over time, and later batches add lines to old receipts
    batches = [[(r, min(9, int(random.expovariate(0.4)) + (day > 3) * random.randrange(4)))
                for r in range(60 * day, 60 * day + 60) for _ in range(4)]
               + [(random.randrange(60 * day + 1), 20 + day % 2) for _ in range(12)] for day in range(7)]
    batches[5] = []
    batches.append(batches[4])  # delivered again
    listed, so_far = None, []
    for batch in batches:
        earlier, new = (spark.createDataFrame(rows, ITEMS) for rows in (so_far, batch))
        listed = incremental.mined_sets(new, "0.1") if listed is None \
            else incremental.updated_sets(earlier, new, listed, "0.1")
        listed = listed.checkpoint()
        so_far = so_far + batch
        frequent = incremental.frequent_sets(listed).collect()
        assert {tuple(r["itemset"]): r["freq"] for r in frequent} == enumerated(so_far, "0.1")
        assert len(frequent) == len({tuple(r["itemset"]) for r in frequent})
    assert 1 <= len(mined) < 5
