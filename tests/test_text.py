"""Tokenizing, word counts, the text scan and the count sink."""

import gzip
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from basketeer.operators.text import sort_by_key, sum_by_key, tokenize, word_count
from basketeer.sources.text import read_lines, write_counts


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def counts(df):
    return {r["token"]: r["freq"] for r in df.collect()}


def test_sample_input(spark):
    result = sort_by_key(word_count(lines_df(spark, ["Initialize this project"])))
    assert [tuple(r) for r in result.collect()] == [("Initialize", 1), ("project", 1), ("this", 1)]


def test_delimiters_are_exactly_five(spark):
    df = lines_df(spark, [" a\tb\fc  ", "x\x0by", "p\xa0q", "", None, "r\ns\rt"])
    got = [r["token"] for r in tokenize(df, "line").collect()]
    assert sorted(got) == sorted(["a", "b", "c", "x\x0by", "p\xa0q", "r", "s", "t"])


def test_case_punctuation_and_repeats_count(spark):
    assert counts(word_count(lines_df(spark, ["a A a, a"]))) == {"A": 1, "a": 2, "a,": 1}


def test_positions_are_zero_based_per_line(spark):
    df = spark.createDataFrame([("f", 1, "x y x"), ("f", 2, "   ")], "f string, n long, line string")
    rows = tokenize(df, "line", keep=["f", "n"], with_pos=True).collect()
    assert sorted((r["n"], r["pos"], r["token"]) for r in rows) == [(1, 0, "x"), (1, 1, "y"), (1, 2, "x")]


def test_sum_by_key_is_64_bit_and_keeps_null_group(spark):
    big = 2**31 - 1
    df = spark.createDataFrame([(1, big), (1, big), (None, 5)], "k long, v int")
    rows = {r["k"]: (r["total"], r["n"]) for r in sum_by_key(df, ["k"], "v", count="n").collect()}
    assert rows == {1: (2 * big, 2), None: (5, 1)}


def test_bom_and_line_ends(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"\xef\xbb\xbfa b\r\nc\rd\n\ne")
    got = sorted(r["line"] for r in read_lines(spark, str(tmp_path)).collect())
    assert got == sorted(["a b", "c", "d", "", "e"])


def test_malformed_utf8_becomes_replacement_character(spark, tmp_path):
    (tmp_path / "bad.txt").write_bytes(b"a\xffb a\xfeb\n")
    assert counts(word_count(read_lines(spark, str(tmp_path)))) == {"a�b": 2}


def test_hidden_files_skipped_and_compressed_read(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\n")
    with gzip.open(tmp_path / "z.gz", "wt") as fh:
        fh.write("two\n")
    (tmp_path / "_h").write_text("hidden\n")
    (tmp_path / ".h").write_text("hidden\n")
    os.makedirs(tmp_path / "_temporary" / "0")
    (tmp_path / "_temporary" / "0" / "x").write_text("hidden\n")
    assert sorted(r["line"] for r in read_lines(spark, str(tmp_path)).collect()) == ["one", "two"]


def test_subfolders_are_read_without_partition_columns(spark, tmp_path):
    (tmp_path / "a.txt").write_text("top\n")
    os.makedirs(tmp_path / "sub")
    (tmp_path / "sub" / "x").write_text("nested\n")
    os.makedirs(tmp_path / "k=1")
    (tmp_path / "k=1" / "x").write_text("keyed\n")
    df = read_lines(spark, str(tmp_path))
    assert df.columns == ["line"]
    assert sorted(r["line"] for r in df.collect()) == ["keyed", "nested", "top"]


def test_byte_order_sort(spark):
    values = ["9", "10", "a", "Z", "\U0001F600", "～"]
    df = spark.createDataFrame([(v, 1) for v in values], "token string, freq long")
    assert [r["token"] for r in sort_by_key(df).collect()] == ["10", "9", "Z", "a", "～", "\U0001F600"]


def test_count_lines_are_not_quoted(spark, tmp_path):
    out = str(tmp_path / "out")
    write_counts(spark.createDataFrame([('a"b', 1)], "token string, freq long"), out)
    assert [r["line"] for r in read_lines(spark, out).collect()] == ['a"b\t1']


def test_null_key_is_an_error(spark, tmp_path):
    df = spark.createDataFrame([(None, 1)], "token string, freq long")
    with pytest.raises(Exception, match="null token"):
        write_counts(df, str(tmp_path / "out"))


def test_existing_output_fails_unless_overwrite(spark, tmp_path):
    out = str(tmp_path / "out")
    df = spark.createDataFrame([("a", 1)], "token string, freq long")
    write_counts(df, out)
    with pytest.raises(AnalysisException):
        write_counts(df, out)
    write_counts(df.withColumn("freq", F.lit(2).cast("long")), out, mode="overwrite")
    assert [r["line"] for r in read_lines(spark, out).collect()] == ["a\t2"]


def test_counts_sum_to_token_total(spark):
    df = lines_df(spark, ["x y  z", "x\tx", "", "w"])
    total = word_count(df).agg(F.sum("freq")).first()[0]
    assert total == tokenize(df, "line").count() == 6
