"""Streaming jobs over small made-up landing folders, including restarts."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from basketeer.streaming import incremental, till_feed, word_count

SCHEMA = pa.schema([
    ("receipt_id", pa.int64()), ("line_no", pa.int32()), ("product_id", pa.int64()),
    ("qty", pa.int32()), ("unit_price", pa.decimal128(10, 2)), ("line_status", pa.string()),
    ("scanned_at", pa.timestamp("us", tz="UTC")), ("received_at", pa.timestamp("us", tz="UTC"))])
T0 = dt.datetime(2026, 3, 2, 9, 0, tzinfo=dt.timezone.utc)


def line(receipt, no, product, minutes, delay_minutes, status="sold", qty=1):
    scanned = T0 + dt.timedelta(minutes=minutes)
    return (receipt, no, product, qty, None, status, scanned,
            scanned + dt.timedelta(minutes=delay_minutes))


def heartbeat(minutes):
    t = T0 + dt.timedelta(minutes=minutes)
    return (None, None, None, None, None, None, t, t)


def land(folder, name, rows, order):
    os.makedirs(folder, exist_ok=True)
    df = pd.DataFrame(rows, columns=SCHEMA.names).sort_values("received_at")
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pandas(df, schema=SCHEMA, preserve_index=False), path)
    os.utime(path, (1_700_000_000 + order, 1_700_000_000 + order))


# Made-up till lines: receipt 1 has a repeated delivery and a line that only
# ever arrives late; receipt 2 is a second basket; receipt 3 has one voided line.
# The feed arrives in order of received_at: every row of the second file was
# received after every row of the first.
WAVE_1 = [line(1, 1, 10, 0, 1), line(1, 2, 20, 1, 1), line(2, 1, 10, 5, 1), line(2, 2, 30, 6, 1)]
WAVE_2 = [line(2, 3, 20, 7, 2), line(1, 2, 20, 1, 30), line(1, 3, 30, 2, 300),
          line(3, 1, 40, 70, 1, status="voided"), line(3, 2, 10, 71, 1)]
BEATS = [heartbeat(60 * 24 * 3), heartbeat(60 * 24 * 3 + 1)]


def run_waves(tmp_path, start):
    landing = str(tmp_path / "landing")
    for i, rows in enumerate([WAVE_1, WAVE_2]):
        land(landing, f"part-{i}.parquet", rows, i)
        if i == 1:
            land(landing, "part-9.parquet", BEATS[:1], 8)
            land(landing, "part-9b.parquet", BEATS[1:], 9)
        query = start(landing)
        query.awaitTermination()
        assert query.exception() is None


def test_product_line_counts_count_each_line_once(spark, tmp_path):
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    run_waves(tmp_path, lambda landing: till_feed.start_product_line_counts(
        spark, landing, table, ckpt, available_now=True, max_files_per_trigger=1))
    got = {r["product_id"]: (r["n_lines"], r["qty"])
           for r in till_feed.read_product_line_counts(spark, table).collect()}
    assert got == {10: (3, 3), 20: (2, 2), 30: (2, 2)}


def assembled(spark, table):
    return {r["receipt_id"]: (r["items"], r["n_late"]) for r in till_feed.read_assembled_baskets(spark, table).collect()}


def test_basket_assembly_keeps_late_lines_out(spark, tmp_path):
    table, ckpt = str(tmp_path / "b"), str(tmp_path / "c")
    run_waves(tmp_path, lambda landing: till_feed.start_basket_assembly(
        spark, landing, table, ckpt, available_now=True, max_files_per_trigger=1))
    assert assembled(spark, table) == {1: ([10, 20], 1), 2: ([10, 20, 30], 0), 3: ([10], 0)}


def test_basket_assembly_loses_and_repeats_nothing(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "b", "c"))
    # made-up lines: receipt 1 pauses for five hours; the last file arrives behind one that was received
    # half an hour later; after it, only heartbeats move the clock
    files = [[line(1, 1, 10, 0, 1)], [line(1, 2, 20, 300, 1), line(2, 1, 10, 330, 1)],
             [line(2, 2, 20, 299, 1), line(3, 1, 30, 298, 2)]]
    for i, rows in enumerate(files):
        land(landing, f"part-{i}.parquet", rows, i)
    start = lambda: till_feed.start_basket_assembly(
        spark, landing, table, ckpt, available_now=True, max_files_per_trigger=1).awaitTermination()
    start()
    assert assembled(spark, table) == {}
    land(landing, "beat-1.parquet", BEATS[:1], 8)
    start()
    expected = {1: ([10, 20], 0), 2: ([10, 20], 0), 3: ([30], 0)}
    assert assembled(spark, table) == expected
    land(landing, "beat-2.parquet", BEATS[1:], 9)
    start()
    assert till_feed.read_assembled_baskets(spark, table).count() == 3 and assembled(spark, table) == expected


def test_pair_counts_count_each_basket_once(spark, tmp_path):
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    run_waves(tmp_path, lambda landing: till_feed.start_pair_counts(
        spark, landing, table, ckpt, available_now=True, max_files_per_trigger=1))
    got = {(r["product_a"], r["product_b"]): r["n_baskets"]
           for r in till_feed.read_pair_counts(spark, table, min_baskets=1).collect()}
    assert got == {(10, 20): 2, (10, 30): 1, (20, 30): 1}


def test_pair_counts_survive_pauses_and_disorder(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "t", "c"))
    # made-up lines: receipt 1 pauses for five hours; the last file holds lines of
    # receipts 1 and 2 that were received before anything in the file ahead of it
    files = [[line(1, 1, 10, 0, 1), line(2, 1, 10, 2, 1)], [line(1, 2, 20, 300, 1)],
             [line(2, 2, 20, 3, 1), line(1, 3, 30, 4, 1), line(1, 1, 10, 0, 1)]]
    for i, rows in enumerate(files):
        land(landing, f"part-{i}.parquet", rows, i)
    till_feed.start_pair_counts(spark, landing, table, ckpt, available_now=True,
                                max_files_per_trigger=1).awaitTermination()
    got = {(r["product_a"], r["product_b"]): r["n_baskets"]
           for r in till_feed.read_pair_counts(spark, table, min_baskets=1).collect()}
    assert got == {(10, 20): 2, (10, 30): 1, (20, 30): 1}


def test_a_stopped_refresh_leaves_the_last_itemsets(spark, tmp_path):
    table = str(tmp_path / "s")
    rows = spark.createDataFrame([([10], 3, 1.0)], "itemset array<bigint>, freq bigint, support double")
    rows.write.parquet(os.path.join(table, "batch_id=0"))
    # a write that was stopped has no success marker
    rows.union(rows).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(os.path.join(table, "batch_id=1"))
    assert incremental.read_itemsets(spark, table).count() == 1


def test_hourly_top_products(spark, tmp_path):
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    run_waves(tmp_path, lambda landing: till_feed.start_hourly_top_products(
        spark, landing, table, ckpt, k=2, available_now=True, max_files_per_trigger=1))
    rows = till_feed.read_hourly_top_products(spark, table).orderBy("window_start", "rank")
    got = [(r["window_start"].hour, r["rank"], r["product_id"], r["n_lines"]) for r in rows.collect()]
    assert got == [(9, 1, 10, 2), (9, 2, 20, 2), (10, 1, 10, 1)]


def test_incremental_itemsets_equal_mining_everything(spark, tmp_path):
    items, sets, ckpt = (str(tmp_path / n) for n in ("i", "s", "c"))
    run_waves(tmp_path, lambda landing: incremental.start_incremental_itemsets(
        spark, landing, items, sets, ckpt, min_support=0.5, available_now=True))
    got = {tuple(r["itemset"]): r["freq"] for r in incremental.read_itemsets(spark, sets).collect()}
    # every sold line counts here, late or not: baskets {10, 20, 30} twice and {10}
    assert got == {(10,): 3, (20,): 2, (30,): 2, (10, 20): 2, (10, 30): 2, (20, 30): 2,
                   (10, 20, 30): 2}


def test_word_count_stream_survives_restart(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / n) for n in ("in", "t", "c"))
    os.makedirs(os.path.join(landing, "sub"))
    with open(os.path.join(landing, "a.txt"), "w") as fh:
        fh.write("x y\nx\n")
    q = word_count.start_word_count(spark, landing, table, ckpt, available_now=True)
    q.awaitTermination()
    with open(os.path.join(landing, "sub", "b.txt"), "w") as fh:
        fh.write("y z\n")
    q = word_count.start_word_count(spark, landing, table, ckpt, available_now=True)
    q.awaitTermination()
    got = {r["token"]: r["freq"] for r in word_count.read_word_counts(spark, table).collect()}
    assert got == {"x": 2, "y": 2, "z": 1}
    assert word_count.read_word_counts(spark, table).agg(F.sum("freq")).first()[0] == 5


def test_small_files_share_a_batch(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "c")
    (tmp_path / "in").mkdir()
    for i in range(12):
        (tmp_path / "in" / f"{i}.txt").write_text("bread milk\n")
    word_count.start_word_count(spark, landing, table, ckpt, available_now=True,
                                max_bytes_per_trigger=66).awaitTermination()
    assert len(list((tmp_path / "t").glob("batch_id=*"))) == 2
    assert {r["token"]: r["freq"] for r in word_count.read_word_counts(spark, table).collect()} == {"bread": 12, "milk": 12}
