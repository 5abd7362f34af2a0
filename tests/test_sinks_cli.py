"""Result sinks and the command-line entry point."""

import pytest
from pyspark.errors import AnalysisException

from basketeer.plans import cli
from basketeer.sources.results import read_itemsets_text, write_itemsets_text, write_results
from basketeer.sources.text import read_lines


def test_itemsets_text_round_trip(spark, tmp_path):
    df = spark.createDataFrame([([1, 20], 5), ([3], 7)], "itemset array<bigint>, freq bigint")
    out = str(tmp_path / "sets")
    write_itemsets_text(df, out)
    assert sorted(r["line"] for r in read_lines(spark, out).collect()) == ["1 20\t5", "3\t7"]
    back = read_itemsets_text(spark, out, "bigint")
    assert sorted((tuple(r["itemset"]), r["freq"]) for r in back.collect()) == [((1, 20), 5), ((3,), 7)]


def test_items_with_white_space_are_rejected(spark, tmp_path):
    df = spark.createDataFrame([(["a b"], 1)], "itemset array<string>, freq bigint")
    with pytest.raises(Exception, match="white space"):
        write_itemsets_text(df, str(tmp_path / "bad"))


def test_parquet_results_keep_arrays_and_refuse_existing_paths(spark, tmp_path):
    df = spark.createDataFrame([(["a"], ["b"], 2, 0.5, 1.0, 2.0)],
                               "antecedent array<string>, consequent array<string>, freq bigint, "
                               "support double, confidence double, lift double")
    out = str(tmp_path / "rules")
    write_results(df, out)
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [tuple(df.first())]
    with pytest.raises(AnalysisException):
        write_results(df, out)
    write_results(df, out, mode="overwrite")


def test_cli_usage_errors_exit_2(spark, capsys):
    assert cli.main(["only-one-path"], spark=spark) == 2
    assert cli.main(["a", "b", "c"], spark=spark) == 2
    assert cli.main(["--job", "nope", "a", "b"], spark=spark) == 2
    assert "Usage" in capsys.readouterr().err


def test_cli_runs_word_count_and_fails_on_existing_output(spark, tmp_path):
    src = tmp_path / "in"
    (src / "sub").mkdir(parents=True)
    (src / "sub" / "f.txt").write_text("b a\na\n")
    out = str(tmp_path / "out")
    assert cli.main(["-D", "spark.sql.shuffle.partitions=4", str(src), out], spark=spark) == 0
    assert [r["line"] for r in read_lines(spark, out).collect()] == ["a\t2", "b\t1"]
    assert cli.main([str(src), out], spark=spark) == 1
    assert cli.main(["--mode", "overwrite", str(src), out], spark=spark) == 0
