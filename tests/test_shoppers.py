"""Analyses of shoppers, against plain Python over small made-up baskets."""

import glob
import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from basketeer.operators.cohesive import cohesive_itemsets
from basketeer.operators.coverage import greedy_cover
from basketeer.plans import search, shoppers
from tests.oracle import duck


def test_cohesive_sets_equal_enumeration(spark):
    random.seed(3)
    families = [(1, 2, 3), (4, 5), (6, 7, 8, 9)]
    baskets = [[0] * (random.random() < 0.7) + [i for i in random.choice(families) if random.random() < 0.7]
               + [random.randrange(12)] for _ in range(150)] + [None, [], [None, 10]]
    sets = [{i for i in b if i is not None} for b in baskets if b]
    n = Counter(c for b in sets for k in range(1, len(b) + 1) for c in combinations(sorted(b), k))
    found = cohesive_itemsets(spark.createDataFrame([(b,) for b in baskets], "items array<long>"), "0.2", 5).collect()
    want = {s: (f, f / max(n[i,] for i in s)) for s, f in n.items() if len(s) > 1 and f >= 5}
    want = {s: v for s, v in want.items() if 5 * v[0] >= max(n[i,] for i in s)}
    assert {tuple(r["itemset"]): (r["freq"], r["cohesion"]) for r in found} == want
    assert len(found) == len(want) and max(map(len, want)) >= 4


def test_cohesive_sets_of_nothing(spark):
    assert cohesive_itemsets(spark.createDataFrame([], "items array<string>"), "0.2", 5).collect() == []


@pytest.mark.parametrize("k", [3, 50])
def test_each_choice_adds_the_most_groups(spark, k):
    random.seed(4)
    groups = [{random.randrange(30) for _ in range(random.randrange(4))} for _ in range(80)]
    left, want = [g for g in groups if g], []
    total = len(left)
    while left and len(want) < k:
        counts = Counter(i for g in left for i in g)
        best = min(counts, key=lambda i: (-counts[i], i))
        left = [g for g in left if best not in g]
        want.append((len(want) + 1, best, counts[best], (total - len(left)) / total))
    found = greedy_cover(spark.createDataFrame([(sorted(g),) for g in groups], "items array<long>"), k)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == want


def test_nothing_to_cover(spark):
    assert greedy_cover(spark.createDataFrame([([],)], "items array<long>"), 3).collect() == []


def test_leaflet_products_reach_members(spark, small_tables):
    bought = duck(small_tables).sql("""
        SELECT DISTINCT member_id, product_id FROM receipt_lines JOIN receipts USING (receipt_id) JOIN products USING (product_id)
        WHERE line_status = 'sold' AND member_id IS NOT NULL AND sku <> 'HOU-000001'""").fetchall()
    found = shoppers.promotion_reach_job(spark, small_tables).orderBy("rank").collect()
    chosen, members = [], {m for m, _ in bought}
    for row in found:
        reached = {m for m, p in bought if p in chosen}
        counts = Counter(p for m, p in bought if m not in reached)
        assert row["product_id"] == min(counts, key=lambda p: (-counts[p], p))
        chosen.append(row["product_id"])
        assert row["reach"] == len({m for m, p in bought if p in chosen}) / len(members)
    assert [r["rank"] for r in found] == list(range(1, 21))


def distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def test_every_trip_is_nearest_to_its_own_segment(spark, small_tables):
    trips = shoppers.trip_segments_job(spark, small_tables).collect()
    names = sorted({d for r in trips for d in r["departments"]})
    point = {tuple(r["departments"]): [float(d in r["departments"]) for d in names] for r in trips}
    members = defaultdict(list)
    for r in trips:
        members[r["segment"]].append(point[tuple(r["departments"])])
    sizes = [len(members[s]) for s in range(1, 9)]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0 and sum(sizes) == len(trips)
    means = {s: [sum(column) / len(rows) for column in zip(*rows)] for s, rows in members.items()}
    for r in trips:
        away = {s: distance(point[tuple(r["departments"])], mean) for s, mean in means.items()}
        assert away[r["segment"]] <= min(away.values()) + 1e-6


def test_few_distinct_trips_are_segments_of_their_own(spark):
    rows = [(i, items) for i, items in enumerate([["a"]] * 3 + [["b"]] * 5 + [["a", "b"]])]
    found = shoppers.segmented(spark.createDataFrame(rows, "receipt_id long, items array<string>"))
    assert {(tuple(r["items"]), r["segment"]) for r in found.collect()} == {(("b",), 1), (("a",), 2), (("a", "b"), 3)}
    profile = shoppers.segment_profiles(found.withColumnRenamed("items", "departments")).collect()
    assert {tuple(r) for r in profile} == {(1, 5, "a", 0.0), (1, 5, "b", 1.0), (2, 3, "a", 1.0), (2, 3, "b", 0.0),
                                           (3, 1, "a", 1.0), (3, 1, "b", 1.0)}


def test_files_of_the_index_hold_ranges_of_tokens(spark, small_tables, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        index = search.review_search_index_job(spark, small_tables, str(tmp_path / "index"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spans = []
    for name in glob.glob(str(tmp_path / "index" / "*.parquet")):
        tokens = pq.read_table(name, columns=["token"]).column(0).to_pylist()
        encoded = [t.encode() for t in tokens]
        assert encoded == sorted(encoded)
        spans.append((encoded[0], encoded[-1]))
    spans.sort()
    assert len(spans) > 1 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    word = index.groupBy("token").count().orderBy("count", ascending=False).first()
    assert search.reviews_with(index, word["token"]).count() == word["count"]
