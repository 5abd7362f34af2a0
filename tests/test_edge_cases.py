"""Folders with hidden names, months that lose their baskets, tables after each batch, and shares from a sample."""

import datetime as dt
import os
import sys

import pytest

from basketeer.plans import approximate, temporal
from basketeer.sources.text import read_lines
from basketeer.streaming import till_feed, word_count
from basketeer.streaming.tables import complete_batches
from tests.test_streaming import WAVE_1, WAVE_2, land


@pytest.fixture
def export(tmp_path):
    """A folder below one with a hidden name; only two of its files are visible."""
    root = tmp_path / "_run=1" / "export files"
    for name in ("a.txt", "_a=b.txt", "_x=1/b.txt", "k=v/c.txt", "k=v/_y=2/d.txt", ".tmp/e.txt", "_old/f.txt"):
        os.makedirs(os.path.dirname(root / name), exist_ok=True)
        (root / name).write_text(name + "\n")
    return str(root)


def test_hidden_folders_are_not_read(spark, export):
    assert sorted(r["line"] for r in read_lines(spark, export).collect()) == ["a.txt", "k=v/c.txt"]


def test_word_count_stream_skips_hidden_folders(spark, export, tmp_path):
    table = str(tmp_path / "counts")
    word_count.start_word_count(spark, export, table, str(tmp_path / "ckpt"), available_now=True).awaitTermination()
    assert {r["token"] for r in word_count.read_word_counts(spark, table).collect()} == {"a.txt", "k=v/c.txt"}


def test_a_month_without_baskets_loses_its_rows(spark, tmp_path):
    def lines(months):
        rows = [(r, 7, "sold", dt.datetime(2026, month, 5)) for month in months for r in range(month * 10, month * 10 + 3)]
        spark.createDataFrame(rows, "receipt_id long, product_id long, line_status string, scanned_at timestamp") \
            .write.mode("overwrite").parquet(str(tmp_path / "receipt_lines.parquet"))

    months = lambda table: sorted(r["month"] for r in table.collect())
    out = str(tmp_path / "out")
    lines([1, 2, 3])
    assert months(temporal.monthly_itemsets_job(spark, str(tmp_path), out)) == ["2026-01", "2026-02", "2026-03"]
    lines([1])
    assert months(temporal.monthly_itemsets_job(spark, str(tmp_path), out, ["2026-02"])) == ["2026-01", "2026-03"]
    assert months(temporal.monthly_itemsets_job(spark, str(tmp_path), out)) == ["2026-01"]


def test_the_table_holds_whole_counts_after_each_batch(spark, tmp_path):
    landing, table = str(tmp_path / "in"), str(tmp_path / "counts")
    for i, wave in enumerate((WAVE_1, WAVE_2)):
        land(landing, f"{i}.parquet", wave, i)
    till_feed.start_product_line_counts(spark, landing, table, str(tmp_path / "ckpt"), available_now=True,
                                        max_files_per_trigger=1).awaitTermination()
    after = [{r["product_id"]: r["n_lines"] for r in spark.read.parquet(f"{table}/batch_id={b}").collect()}
             for b in complete_batches(spark, table)]
    assert after[0] == {10: 2, 20: 1, 30: 1} and after[-1] == {10: 3, 20: 2, 30: 2}


def test_shares_from_a_sample_of_lines(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    share = lambda **k: {r["product_id"]: r["est_share"] for r in approximate.approx_heavy_products(spark, tables, **k).collect()}
    exact, sampled = share(min_share=0.001, counted_lines=sys.maxsize), share(counted_lines=15_000)
    heavy = {p for p, s in exact.items() if s >= 0.012}
    assert heavy and heavy <= set(sampled)
    assert all(0 < abs(exact[p] - s) < 0.01 for p, s in sampled.items())
