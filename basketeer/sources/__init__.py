"""Scans and sinks: text folders, Parquet tables and formatted result files."""

from basketeer.sources.text import read_lines, write_counts, write_lines
from basketeer.sources.tables import read_table
from basketeer.sources.results import (read_itemsets_text, write_itemsets_text,
                                       write_parquet, write_results)

__all__ = ["read_lines", "write_counts", "write_lines", "read_table",
           "write_itemsets_text", "read_itemsets_text", "write_parquet", "write_results"]
