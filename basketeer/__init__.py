"""Market basket analysis and token counting on Apache Spark.

The package turns till feeds, tables and text files into baskets, mines exact
frequent itemsets level by level (or with the partitioned two-pass SON method),
counts the support of given itemsets, derives "bought X, also bought Y" rules
with support, confidence and lift, and counts words in large text collections.

Everything is a DataFrame-in, DataFrame-out function; the heavy lifting runs as
Spark joins, aggregations and explodes so that Catalyst and AQE plan it.
"""

__version__ = "0.1.0"
