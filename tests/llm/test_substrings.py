"""Suffix arrays and repeated passages, against brute force. All texts here are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from basketeer.llm import substrings
from basketeer.llm.substrings import without_repeated_passages
from basketeer.llm.suffix_array import suffix_order

CLASHING = "doc_id long, text string, rank int, anchor string, content int, kept string"


def test_suffix_order_equals_sorting():
    rng = random.Random(1)
    for _ in range(500):
        texts = ["".join(rng.choices("abc"[:rng.randint(1, 3)], k=rng.randint(0, 12))) for _ in range(rng.randint(1, 6))]
        letters = [ord(c) for text in texts for c in text + "\0"]
        suffixes = [text[i:] for text in texts for i in range(len(text) + 1)]
        expected = sorted(range(len(letters)), key=lambda p: (suffixes[p], p))
        assert suffix_order(np.array(letters, dtype=np.int16)).tolist() == expected, texts


def by_trying(rows, length):
    """Removed bytes by a set of all strings of the earlier documents."""
    texts = [((1 << 63) if doc is None else doc, (text or "").encode()) for doc, text in rows]
    out = []
    for doc, data in texts:
        earlier = {other[i:i + length] for d, other in texts if d < doc for i in range(len(other) - length + 1)}
        removed = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in earlier:
                removed[i:i + length] = b"\1" * length
        spans = len(bytes(removed).replace(b"\0", b" ").split())
        out.append((bytes(b for b, r in zip(data, removed) if not r), len(data), sum(removed), spans))
    return out


@pytest.mark.parametrize("crowded", [10_000, 3])
def test_removes_what_earlier_documents_hold(spark, monkeypatch, crowded):
    monkeypatch.setattr(substrings, "CROWDED", crowded)
    monkeypatch.setattr(substrings, "PORTION", 700)  # so that texts are cut
    rng = random.Random(4)
    passages = ["".join(rng.choices("abcdé ", k=rng.randint(40, 160))) for _ in range(6)] + [" " * 70, "ab" * 40]
    rows = [(rng.randint(1, 60), "".join(rng.choice([rng.choice(passages), "".join(rng.choices("abcd ", k=30))])
                                         for _ in range(rng.randint(0, 8)))) for _ in range(70)]
    rows += [(3, None), (4, ""), (None, passages[0]), (None, passages[0] + "!"), rows[0], (61, "x" * 900), (62, "x" * 51)]
    table = spark.createDataFrame([(*row, k, "a", 1, "k") for k, row in enumerate(rows)], CLASHING).repartition(3)
    found = without_repeated_passages(table).collect()
    expected = [(doc, *result) for (doc, _), result in zip(rows, by_trying(rows, 50))]
    key = lambda row: (row[0] is None, row[0] or 0, *row[1:])
    assert sorted(((r[0], bytes(r[1]), *r[2:]) for r in found), key=key) == sorted(expected, key=key)


def test_each_run_is_one_number_beside_its_anchor(monkeypatch):
    monkeypatch.setattr(substrings, "PORTION", 700)
    text = "".join(random.Random(5).choices("abcd ", k=3000)) + "a" * 300
    batch = pa.RecordBatch.from_arrays([pa.array([7]), pa.array([text.encode()])], ["rank", "content"])
    found = pa.Table.from_batches(substrings._all_runs(iter([batch]), 50))
    assert found.column_names == ["rank", "anchor", "spot"]
    runs = [divmod(spot, 50) for spot in found["spot"].to_pylist()]
    assert [at for start, count in runs for at in range(start, start + count)] == list(range(len(text) - 49))


def test_no_documents(spark):
    assert without_repeated_passages(spark.createDataFrame([], CLASHING)).collect() == []


def test_entries_are_shuffled_once(spark):
    entries = spark.range(50).selectExpr("id % 5 AS anchor", "id AS string_hash", "CAST(repeat('ab', 20) AS binary) AS string",
                                         "id AS rank").localCheckpoint()
    first = substrings._first_of_entries(entries, 16)
    assert first._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert first.count() == 50
