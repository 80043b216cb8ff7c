"""Test that the CLI runs corpus queries and never overwrites existing output."""

import pytest

from tests.llm.corpus import collect_sorted_tuples
from txnscore.llm import queries
from txnscore.llm.cli import main


def test_writes_query_output_and_refuses_to_overwrite(
    spark, small_dir, tmp_path, capsys
):
    output_path = str(tmp_path / "matches")
    args = ["top_inner_products", "--data", small_dir, "--output", output_path]
    assert [main(args), main(args)] == [0, 1]
    assert "already exists" in capsys.readouterr().err
    output_df = spark.read.parquet(output_path)
    assert collect_sorted_tuples(output_df) == collect_sorted_tuples(
        queries.top_inner_products(spark, small_dir)
    )


def test_help_lists_queries_but_not_imported_functions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "passage_dedup" in help_text and "read_table" not in help_text
