"""Reference SQL (DuckDB) for frequent itemsets and rules, used as test oracles.

Enumerating every subset of every basket in SQL explodes on wide baskets, so
the SQL is level-wise: level ``k`` extends only the
occurrences of frequent ``(k-1)``-itemsets. The levels are written out up to
``MAX_LEVELS``, far beyond the deepest itemset these analyses produce.

Inputs are two CTE names: ``items(g, basket_id, item)`` with distinct rows and
``thresholds(g, n, min_count)`` per group ``g`` (one constant group when the
analysis is not grouped).
"""

from __future__ import annotations

MAX_LEVELS = 12


def frequent_itemsets_ctes(max_size: int | None = None, excluded_pairs: str | None = None) -> str:
    """CTEs ``fi(g, itemset, freq, support)`` built from ``items`` and ``thresholds``.

    ``excluded_pairs`` names a CTE ``(u, v)`` with ``u < v`` of items that may
    not occur in the same itemset; extensions forming such a pair are skipped.
    """
    levels = MAX_LEVELS if max_size is None else min(max_size, MAX_LEVELS)
    parts = ["""l1 AS (
  SELECT i.g, [i.item] AS itemset, count(*) AS freq FROM items i JOIN thresholds t USING (g)
  GROUP BY i.g, i.item, t.min_count HAVING count(*) >= t.min_count
), fitems AS (
  SELECT i.g, i.basket_id, i.item FROM items i JOIN l1 ON l1.g = i.g AND l1.itemset = [i.item]
), o1 AS (
  SELECT g, basket_id, [item] AS itemset, item AS last FROM fitems
)"""]
    for k in range(2, levels + 1):
        excluded = "" if excluded_pairs is None else (
            f"\n  WHERE NOT EXISTS (SELECT 1 FROM {excluded_pairs} x "
            f"WHERE x.v = f.item AND list_contains(o.itemset, x.u))")
        parts.append(f"""c{k} AS (
  SELECT o.g, o.basket_id, list_append(o.itemset, f.item) AS itemset, f.item AS last
  FROM o{k - 1} o JOIN fitems f ON f.g = o.g AND f.basket_id = o.basket_id AND f.item > o.last{excluded}
), l{k} AS (
  SELECT c.g, c.itemset, count(*) AS freq FROM c{k} c JOIN thresholds t USING (g)
  GROUP BY c.g, c.itemset, t.min_count HAVING count(*) >= t.min_count
), o{k} AS (
  SELECT c.* FROM c{k} c SEMI JOIN l{k} ON l{k}.g = c.g AND l{k}.itemset = c.itemset
)""")
    union = "\n  UNION ALL ".join(f"SELECT g, itemset, freq FROM l{k}" for k in range(1, levels + 1))
    parts.append(f"""fi AS (
  SELECT u.g, u.itemset, u.freq, u.freq / t.n AS support
  FROM ({union}) u JOIN thresholds t USING (g)
)""")
    return ",\n".join(parts)


RULES_CTES = """splits AS (
  SELECT z.g, z.freq, z.support,
         list_filter(z.itemset, lambda x, i: (m >> (i - 1)) % 2 = 1) AS antecedent,
         list_filter(z.itemset, lambda x, i: (m >> (i - 1)) % 2 = 0) AS consequent
  FROM fi z, unnest(generate_series(1, (CAST(1 AS BIGINT) << len(z.itemset)) - 2)) AS t(m)
  WHERE len(z.itemset) >= 2
), scored AS (
  SELECT s.g, s.antecedent, s.consequent, s.freq, s.support, s.freq / x.freq AS confidence,
         s.freq * round(s.freq / s.support) / (CAST(x.freq AS DOUBLE) * y.freq) AS lift
  FROM splits s
  JOIN fi x ON x.g = s.g AND x.itemset = s.antecedent
  JOIN fi y ON y.g = s.g AND y.itemset = s.consequent
)"""


def itemsets_sql(inputs: str, max_size: int | None = None, group_as: str | None = None) -> str:
    """``[group,] itemset, freq, support`` from ``inputs`` (CTEs items, thresholds)."""
    group = f"g AS {group_as}, " if group_as else ""
    return (f"WITH {inputs},\n{frequent_itemsets_ctes(max_size)}\n"
            f"SELECT {group}itemset, freq, support FROM fi")


def rules_sql(inputs: str, min_confidence: str, group_as: str | None = None) -> str:
    """``[group,] antecedent, consequent, freq, support, confidence, lift``."""
    group = f"g AS {group_as}, " if group_as else ""
    return (f"WITH {inputs},\n{frequent_itemsets_ctes()},\n{RULES_CTES}\n"
            f"SELECT {group}antecedent, consequent, freq, support, confidence, lift FROM scored\n"
            f"WHERE confidence >= {min_confidence}")


def sold_items(extra_where: str = "") -> str:
    """``items`` over sold receipt lines, one constant group."""
    return f"""items AS (
  SELECT DISTINCT 0 AS g, receipt_id AS basket_id, product_id AS item FROM receipt_lines
  WHERE line_status = 'sold' AND product_id IS NOT NULL {extra_where}
)"""


def support_thresholds(numerator: int, denominator: int, floor: int = 1) -> str:
    """``thresholds`` at ``max(floor, ceil(numerator / denominator * n))`` per group."""
    return f"""thresholds AS (
  SELECT g, count(DISTINCT basket_id) AS n,
         greatest({floor}, (count(DISTINCT basket_id) * {numerator} + {denominator - 1})
                           // {denominator}) AS min_count
  FROM items GROUP BY g
)"""


def count_thresholds(min_count: int) -> str:
    return f"""thresholds AS (
  SELECT g, count(DISTINCT basket_id) AS n, {min_count} AS min_count FROM items GROUP BY g
)"""
