"""Physical plans keep the work in the JVM, pruned and partially aggregated."""

from basketeer.operators.mining import frequent_itemsets
from basketeer.plans import receipts, wordcount

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_combines_before_the_shuffle(spark, small_tables):
    text = plan(wordcount.word_count(spark, small_tables))
    assert "partial_count" in text
    assert text.index("Exchange") < text.index("partial_count")
    assert not any(node in text for node in PYTHON_NODES)


def test_sold_baskets_push_the_filter_and_prune_columns(spark, small_tables):
    text = plan(receipts.load_sold_baskets(spark, small_tables))
    assert "PushedFilters: [IsNotNull(line_status), EqualTo(line_status,sold)" in text
    assert "ReadSchema: struct<receipt_id:bigint,product_id:bigint,line_status:string>" in text
    assert "partial_collect_set" in text


def test_mining_runs_without_python_workers(spark, small_tables):
    itemsets = frequent_itemsets(receipts.load_sold_baskets(spark, small_tables),
                                 min_support=0.01)
    text = plan(itemsets)
    assert not any(node in text for node in PYTHON_NODES)
