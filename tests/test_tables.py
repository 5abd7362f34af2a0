"""Each table query against its reference SQL in DuckDB, at the smallest scale."""

import pytest

from basketeer.plans import (approximate, assortment, legacy_import, orders, quality, receipts, search, segments, sequences,
                             shoppers, son_stages, taxonomy, temporal, text_jobs, wordcount)
from tests.oracle import difference, duck

CASES = [
    (wordcount.tokenize_lines, wordcount.LINE_TOKENS_SQL),
    (wordcount.word_count, wordcount.TOKEN_COUNTS_SQL),
    (wordcount.sorted_word_count, wordcount.SORTED_TOKEN_COUNTS_SQL),
    (wordcount.counts_text_roundtrip, wordcount.COUNT_LINES_SQL),
    (wordcount.review_word_count_by_lang, wordcount.REVIEW_TOKEN_COUNTS_BY_LANG_SQL),
    (wordcount.review_word_count_job, wordcount.REVIEW_TOKEN_COUNTS_SQL),
    (wordcount.text_baskets, wordcount.TEXT_BASKETS_SQL),
    (wordcount.file_local_itemsets, wordcount.FILE_LOCAL_ITEMSETS_SQL),
    (receipts.sum_qty_by_product, receipts.QTY_BY_PRODUCT_SQL),
    (receipts.table_baskets, receipts.ALL_LINE_BASKETS_SQL),
    (receipts.receipt_baskets_job, receipts.SOLD_BASKETS_WITH_LINES_SQL),
    (receipts.basket_size_histogram, receipts.BASKET_SIZE_HISTOGRAM_SQL),
    (receipts.item_support_vs_occurrences, receipts.SUPPORT_VS_OCCURRENCES_SQL),
    (receipts.bundle_support, receipts.BUNDLE_SUPPORT_SQL),
    (receipts.bundle_pair_counts, receipts.BUNDLE_PAIR_COUNTS_SQL),
    (receipts.product_itemsets, receipts.FREQUENT_PRODUCT_ITEMSETS_SQL),
    (receipts.product_pairs, receipts.PRODUCT_PAIRS_SQL),
    (receipts.receipt_itemsets_job, receipts.RECEIPT_ITEMSETS_SQL),
    (receipts.itemsets_text_roundtrip, receipts.ITEMSET_LINES_SQL),
    (receipts.closed_product_itemsets, receipts.CLOSED_ITEMSETS_SQL),
    (receipts.maximal_product_itemsets, receipts.MAXIMAL_ITEMSETS_SQL),
    (receipts.product_rules, receipts.PRODUCT_RULES_SQL),
    (receipts.receipt_rules_job, receipts.RECEIPT_RULES_SQL),
    (receipts.rules_parquet_roundtrip, receipts.RECEIPT_RULES_SQL),
    (receipts.top_rules_by_lift, receipts.TOP_RULES_BY_LIFT_SQL),
    (receipts.cross_sell_for_product, receipts.CROSS_SELL_SQL),
    (receipts.rules_without_bag, receipts.RULES_WITHOUT_BAG_SQL),
    (receipts.top_k_itemsets, receipts.TOP_PAIRS_AND_LARGER_SQL),
    (son_stages.chunk_thresholds, son_stages.CHUNK_THRESHOLDS_SQL),
    (son_stages.local_itemsets, son_stages.LOCAL_ITEMSETS_SQL),
    (son_stages.distinct_candidates, son_stages.DISTINCT_CANDIDATES_SQL),
    (son_stages.count_candidates_by_chunk, son_stages.CANDIDATE_COUNTS_BY_CHUNK_SQL),
    (son_stages.merged_counts, son_stages.MERGED_COUNTS_SQL),
    (segments.store_local_itemsets, segments.STORE_ITEMSETS_SQL),
    (segments.format_rules, segments.FORMAT_RULES_SQL),
    (taxonomy.brand_itemsets, taxonomy.BRAND_ITEMSETS_SQL),
    (taxonomy.department_pair_lift, taxonomy.DEPARTMENT_PAIRS_SQL),
    (taxonomy.subcategory_rules_job, taxonomy.SUBCATEGORY_RULES_SQL),
    (temporal.monthly_itemsets_job, temporal.MONTHLY_ITEMSETS_SQL),
    (temporal.rule_drift_between_quarters, temporal.RULE_DRIFT_SQL),
    (temporal.sliding_window_rules, temporal.SLIDING_WINDOW_RULES_SQL),
    (temporal.weekly_pair_trend, temporal.WEEKLY_PAIRS_SQL),
    (temporal.basket_completion, temporal.COMPLETION_SQL),
    (temporal.rule_holdout_confidence, temporal.HOLDOUT_SQL),
    (sequences.sequential_product_pairs, sequences.SEQUENTIAL_PAIRS_SQL),
    (taxonomy.generalized_rules, taxonomy.GENERALIZED_RULES_SQL),
    (text_jobs.rules_text_roundtrip, text_jobs.TEXT_RULES_SQL),
    (shoppers.niche_itemsets_job, shoppers.NICHE_ITEMSETS_SQL),
    (shoppers.situation_rules_job, shoppers.SITUATION_RULES_SQL),
    (search.review_search_index_job, search.REVIEW_INDEX_SQL),
    (orders.order_brand_itemsets, orders.ORDER_BRAND_ITEMSETS_SQL),
    (orders.order_brand_rules, orders.ORDER_BRAND_RULES_SQL),
    (orders.order_type_rules, orders.ORDER_TYPE_RULES_SQL),
    (orders.document_word_count, orders.DOCUMENT_TOKEN_COUNTS_SQL),
    (receipts.receipt_itemsets_by_son, receipts.RECEIPT_ITEMSETS_SQL),
    (receipts.receipt_itemsets_by_fpgrowth, receipts.RECEIPT_ITEMSETS_SQL),
    (approximate.approx_heavy_products, approximate.HEAVY_PRODUCTS_SQL),
    (approximate.approx_top_tokens, approximate.TOP_REVIEW_TOKENS_SQL),
    (approximate.sampled_itemsets, approximate.SAMPLED_ITEMSETS_SQL),
    (quality.dedupe_receipt_lines, quality.FIRST_ARRIVALS_SQL),
    (quality.quarantine_receipt_lines, quality.QUARANTINE_REASONS_SQL),
    (quality.sku_conflicts, quality.SHARED_SKUS_SQL),
    (quality.review_reposts, quality.REPOST_LINKS_SQL),
    (quality.unknown_sku_tokens, quality.UNKNOWN_TOKENS_SQL),
    (quality.text_vs_till_support, quality.TEXT_AND_TILL_SUPPORT_SQL),
    (assortment.department_rules, assortment.DEPARTMENT_RULES_SQL),
    (assortment.substitute_pairs, assortment.SUBSTITUTE_PAIRS_SQL),
    (assortment.product_groups, assortment.PRODUCT_GROUPS_SQL),
    (legacy_import.legacy_basket_import_job, legacy_import.LEGACY_BASKETS_SQL),
]


@pytest.fixture(scope="module")
def con(small_tables):
    return duck(small_tables)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, small_tables, con, query, sql):
    assert difference(query(spark, small_tables), con, sql) is None


def test_text_jobs_match_reference_sql(spark, small_tables, con, tmp_path):
    from tests.export_files import write_export_files
    folder = write_export_files(small_tables, tmp_path / "exports")
    text_jobs.word_count_job(spark, folder, str(tmp_path / "wc"))
    parsed = wordcount.parse_count_lines(
        spark.read.text(str(tmp_path / "wc")).withColumnRenamed("value", "line"))
    assert difference(parsed, con, wordcount.FILE_TOKEN_COUNTS_SQL) is None
    assert difference(text_jobs.text_basket_itemsets(spark, folder), con,
                      text_jobs.TEXT_ITEMSETS_SQL) is None
    text_jobs.text_basket_rules_job(spark, folder, str(tmp_path / "rules"))
    assert difference(spark.read.parquet(str(tmp_path / "rules")), con,
                      text_jobs.TEXT_RULES_SQL) is None
