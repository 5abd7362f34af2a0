"""DataFrame-in, DataFrame-out operators: tokens, baskets, itemsets, rules."""

from basketeer.operators.baskets import clean_baskets, text_baskets, to_baskets
from basketeer.operators.condensed import closed_itemsets, maximal_itemsets, rank_top
from basketeer.operators.containment import count_candidates, match_candidates
from basketeer.operators.mining import frequent_itemsets, grouped_frequent_itemsets
from basketeer.operators.rules import derive_rules
from basketeer.operators.son import (chunk_thresholds, distinct_candidates, local_itemsets,
                                     merge_counts, son_itemsets)
from basketeer.operators.text import sort_by_key, sum_by_key, tokenize, word_count

__all__ = [
    "tokenize", "word_count", "sum_by_key", "sort_by_key",
    "to_baskets", "text_baskets", "clean_baskets",
    "frequent_itemsets", "grouped_frequent_itemsets",
    "chunk_thresholds", "local_itemsets", "distinct_candidates", "count_candidates",
    "match_candidates", "merge_counts", "son_itemsets",
    "derive_rules", "closed_itemsets", "maximal_itemsets", "rank_top",
]
