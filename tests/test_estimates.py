"""Estimates stay within their stated error bounds."""

import duckdb
import pytest

from basketeer.plans import approximate
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def tables(request, data_root):
    import os
    return os.path.join(data_root, request.param)


def test_distinct_tokens_within_two_percent(spark, tables):
    exact = duck(tables).sql(r"""
        SELECT count(DISTINCT token) FROM (
          SELECT unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS token
          FROM product_reviews WHERE body IS NOT NULL)""").fetchall()[0][0]
    estimate = approximate.approx_distinct_tokens(spark, tables).first()["n_distinct"]
    assert abs(estimate - exact) <= 0.02 * exact


def test_basket_size_quantiles_within_rank_bounds(spark, tables):
    sizes = sorted(r[0] for r in duck(tables).sql("""
        SELECT count(DISTINCT product_id) FROM receipt_lines
        WHERE line_status = 'sold' AND product_id IS NOT NULL GROUP BY receipt_id""").fetchall())
    n = len(sizes)
    rows = approximate.approx_basket_size_quantiles(spark, tables).orderBy("q").collect()
    assert [r["q"] for r in rows] == [0.5, 0.9, 0.99]
    assert [r["basket_size"] for r in rows] == sorted(r["basket_size"] for r in rows)
    for r in rows:
        ranks = [i + 1 for i, s in enumerate(sizes) if s == r["basket_size"]]
        assert ranks, "the size must be taken by some basket"
        target = r["q"] * n
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sample_size_grows_with_precision():
    assert approximate.sample_size(0.0005, 0.0045) > approximate.sample_size(0.001, 0.0045) > 0


def test_duckdb_available():
    assert duckdb.sql("SELECT 1").fetchall() == [(1,)]
