"""Results must not depend on how large, wide or rare the input is."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from basketeer.operators import derive_rules, frequent_itemsets
from basketeer.operators.baskets import text_baskets
from basketeer.operators.mining import grouped_frequent_itemsets
from basketeer.plans.receipts import subsets_in_order, top_k_itemsets
from basketeer.plans.wordcount import parse_count_lines
from basketeer.sources.results import read_rules_text, write_results
from basketeer.sources.text import read_lines, write_counts


def test_top_itemsets_fill_up_with_sets_bought_once(spark, tmp_path):
    lines = [(r, p, "sold") for r, items in enumerate([[1, 2, 3], [1, 2], [4, 5, 6, 7]]) for p in items]
    spark.createDataFrame(lines, "receipt_id long, product_id long, line_status string") \
        .write.parquet(str(tmp_path / "receipt_lines.parquet"))
    got = [(r["freq"], tuple(r["itemset"])) for r in top_k_itemsets(spark, str(tmp_path), k=10).orderBy("rank").collect()]
    once = sorted(tuple(s) for b in ([1, 2, 3], [4, 5, 6, 7]) for s in subsets_in_order(b, 2) if s != [1, 2])
    assert got == [(2, (1, 2))] + [(1, s) for s in once[:9]]


def test_subsets_come_in_ascending_order():
    assert list(subsets_in_order([1, 2, 3], 2)) == [[1, 2], [1, 2, 3], [1, 3], [2, 3]]


def test_a_wide_basket_is_mined_at_a_threshold_of_one(spark):
    baskets = spark.createDataFrame([(list(range(25)),)], "items array<long>")
    assert frequent_itemsets(baskets, min_count=1, max_size=2).count() == 25 + 300


def test_mirrored_rules_have_the_same_lift(spark):
    baskets = spark.createDataFrame([([1, 2],)] * 3 + [([1],)] * 7 + [([2],)] * 11 + [([3],)] * 8, "items array<long>")
    rules = derive_rules(frequent_itemsets(baskets, min_count=1), 0.0).collect()
    lift = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["lift"] for r in rules}
    assert lift[(1,), (2,)] == lift[(2,), (1,)] == 3 * 29 / (10 * 14)


def test_a_null_group_is_an_error(spark):
    baskets = spark.createDataFrame([(None, [1]), ("a", [1])], "store string, items array<long>")
    with pytest.raises(PySparkException, match="null group"):
        grouped_frequent_itemsets(baskets, "store", min_count=1).collect()


def test_excluded_pairs_need_the_level_wise_method(spark):
    baskets = spark.createDataFrame([([1, 2],)], "items array<long>")
    pairs = spark.createDataFrame([(1, 2)], "u long, v long")
    with pytest.raises(ValueError):
        frequent_itemsets(baskets, min_count=1, method="son", exclude_pairs=pairs)


# the tokens below are made up to hold characters that some readers treat as line ends or marks
ODD_TOKENS = ["﻿a", "b c", "d\u0085e", "f g", 'h"i\\']


def test_count_lines_survive_odd_characters(spark, tmp_path):
    counts = spark.createDataFrame([(t, i + 1) for i, t in enumerate(ODD_TOKENS)], "token string, freq long")
    write_counts(counts.coalesce(1), str(tmp_path / "out"))
    back = parse_count_lines(read_lines(spark, str(tmp_path / "out")))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, counts.collect()))


def test_rule_lines_survive_odd_characters(spark, tmp_path):
    rules = spark.createDataFrame([([t], ["x", "y"], 3, 0.1, 1 / 3, 2 / 7) for t in ODD_TOKENS],
                                  "antecedent array<string>, consequent array<string>, freq long, "
                                  "support double, confidence double, lift double")
    write_results(rules.coalesce(1), str(tmp_path / "out"), format="text")
    assert sorted(map(str, read_rules_text(spark, str(tmp_path / "out")).collect())) == sorted(map(str, rules.collect()))


def test_marks_inside_files_belong_to_tokens(spark):
    lines = spark.createDataFrame([("﻿a b",)], "line string")
    assert text_baskets(lines, strip_marks=False).first()["items"] == ["b", "﻿a"]
    assert text_baskets(lines).first()["items"] == ["a", "b"]


def test_files_named_with_an_underscore_are_skipped(spark, tmp_path):
    (tmp_path / "_a=b.txt").write_text("no\n")
    (tmp_path / "a.txt").write_text("yes\n")
    assert [r["line"] for r in read_lines(spark, str(tmp_path)).select(F.col("line")).collect()] == ["yes"]
