"""Tokenizing text the way a default Java ``StringTokenizer`` does.

A token is a maximal run of characters other than the five delimiters space,
tab, line feed, carriage return and form feed. Vertical tab, no-break space and
U+FEFF are token characters; case, punctuation and Unicode form are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five token delimiters: space, tab, line feed, carriage return, form feed.
SEPARATOR_PATTERN = r"[ \t\n\r\f]"
# One token: a maximal run of anything else.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(col) -> Column:
    """Array of the tokens of a string column, in order; null text gives null."""
    return F.regexp_extract_all(_col(col), F.lit(TOKEN_PATTERN), 0)


def strip_bom(col) -> Column:
    """Remove one byte-order mark (U+FEFF) at the very start of the text."""
    return F.regexp_replace(_col(col), "^\ufeff", "")
