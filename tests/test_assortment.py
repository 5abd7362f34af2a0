"""Jobs over small made-up till feeds and export files."""

import datetime as dt
from decimal import Decimal

import pytest

from basketeer.operators import substitutes
from basketeer.operators.components import connected_components
from basketeer.operators.substitutes import rarely_joint_pairs
from basketeer.plans import legacy_import
from basketeer.plans.assortment import revenue_itemsets

LINES = """receipt_id long, line_no int, product_id long, qty int, unit_price decimal(10,2), line_status string,
           scanned_at timestamp, received_at timestamp"""


def test_repeated_and_invalid_lines_earn_nothing(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [(r, n, p, 2, Decimal("1.50"), "sold", day, day) for r in (1, 2, 3) for n, p in enumerate((10, 11))]
    later = [(*row[:7], day + dt.timedelta(hours=3)) for row in rows]
    bad = [(1, 5, 12, 1, Decimal("99.00"), "voided", day, day), (2, 5, 12, 0, Decimal("99.00"), "sold", day, day),
           (3, 5, 12, 1, None, "sold", day, day), (3, 6, None, 1, Decimal("99.00"), "sold", day, day)]
    found = revenue_itemsets(spark.createDataFrame(rows + later + bad, LINES)).collect()
    assert [tuple(r) for r in found] == [([10, 11], 3, Decimal("18.00"), 1.0)]


@pytest.mark.parametrize("block", [1000, 2])
def test_pairs_that_never_meet_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(substitutes, "BLOCK", block)
    baskets = [[1, 3], [2, 3]] * 40 + [[1, 2]] * 5 + [[4]] * 30 + [[5, 1]] + [None, []]
    found = {(r["a"], r["b"]): r["n_both"] for r in
             rarely_joint_pairs(spark.createDataFrame([(b,) for b in baskets], "items array<long>")).collect()}
    real = [set(b) for b in baskets if b]
    count = lambda *items: sum(set(items) <= b for b in real)
    assert found == {(a, b): count(a, b) for a in range(1, 6) for b in range(a + 1, 6)
                     if count(a) * count(b) >= 10 * len(real) and 2 * count(a, b) * len(real) <= count(a) * count(b)}
    assert found[1, 2] == 5 and found[1, 4] == 0


def test_chains_of_any_length_are_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 70)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 71)} | {100: 100, 101: 100}


def test_importing_a_file_again_replaces_its_rows_only(spark, tmp_path):
    products = spark.createDataFrame([(1, "GRO-1"), (2, "gro-2"), (3, "É-3"), (4, "HOU-4"), (5, "hou-4")],
                                     "product_id long, sku string")
    exported = lambda rows: spark.createDataFrame(rows, "file_name string, line_no long, line string")
    baskets = lambda: {tuple(r) for r in legacy_import.imported_baskets(spark, folder)
                       .selectExpr("file_name", "line_no", "array_join(items, ' ')", "n_unresolved").collect()}
    unresolved = lambda: {tuple(r) for r in legacy_import.unresolved_tokens(spark, folder).collect()}
    folder = str(tmp_path / "import")
    first = [("a", 1, "﻿Gro-1 GRO-2\tgro-1 hou-4 what"), ("a", 2, "é-3"), ("b", 1, "GRO-2"), ("b", 1, "GRO-2"),
             ("b", 2, " ")]
    legacy_import.import_files(exported(first), products, folder)
    assert baskets() == {("a", 1, "1 2", 2), ("b", 1, "2", 0)}
    assert unresolved() == {("a", 1, "hou-4", "ambiguous"), ("a", 1, "what", "unknown"), ("a", 2, "é-3", "unknown")}
    legacy_import.import_files(exported([("a", 1, "É-3")]), products, folder)
    assert baskets() == {("a", 1, "3", 0), ("b", 1, "2", 0)} and unresolved() == set()
    emptied = spark.createDataFrame([("b",)], "file_name string")
    legacy_import.import_files(exported([]), products, folder, emptied)
    assert baskets() == {("a", 1, "3", 0)}
