"""Column expressions shared by the operators: tokens, item sets and thresholds."""

from basketeer.functions.text import (TOKEN_PATTERN, SEPARATOR_PATTERN, strip_bom,
                                      tokens)
from basketeer.functions.sets import item_set
from basketeer.functions.thresholds import (ceil_scaled, count_threshold,
                                            scaled_group_threshold,
                                            support_fraction)

__all__ = [
    "TOKEN_PATTERN", "SEPARATOR_PATTERN", "tokens", "strip_bom", "item_set",
    "count_threshold", "support_fraction", "ceil_scaled", "scaled_group_threshold",
]
