"""Tests for reading CSV files from disk. The malformed lines are synthetic."""

import gzip
import math
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests import awkward_data
from tests.builders import (
    to_csv_lines,
    make_separable_transactions,
    get_physical_plan,
    make_transaction,
    write_lines,
)
from txnscore.errors import MissingInputError, SettingsError
from txnscore.frames import create_small_df
from txnscore.functions.csv_text import (
    TYPE_WIDENING_ORDER,
    narrowest_type_index,
    split_cells,
    cast_cell,
)
from txnscore.jobs.loading import load_exports
from txnscore.operators.csv_records import infer_column_types, parse_records
from txnscore.schema import LABELLED_FIELDS
from txnscore.sources.line_files import read_csv_lines
from txnscore.sources.tables import table_path

COLUMNS = [field.column for field in LABELLED_FIELDS]


def test_split_cells_preserves_quoted_commas_and_whitespace(spark):
    expected = {
        "a, b ,": ["a", " b ", ""],
        '"a,b",,""': ["a,b", "", ""],
        '"say ""hi""", x,"$1"': ['say "hi"', " x", "$1"],
        'a"b,",",c': ['a"b', ",", "c"],
        '"open,é': ['"open', "é"],
    }
    lines_df = create_small_df(spark, zip(expected), "line string")
    assert dict(lines_df.select("line", split_cells(col("line"))).collect()) == expected


def test_numeric_casting_and_type_inference(spark):
    expected = {
        "+5": (5, 5.0, "int"),
        "-2147483648": (-(2**31), -(2.0**31), "int"),
        "2147483648": (None, 2.0**31, "bigint"),
        "9223372036854775808": (None, 2.0**63, "double"),
        "1.0": (None, 1.0, "double"),
        "-.5E+1": (None, -5.0, "double"),
        "NaN": (None, math.nan, "double"),
    } | dict.fromkeys(
        ["nan", "1d", "2f", "0x1p3", "1,5", "1e", "-", "٣"], (None, None, "string")
    )
    cells_df = create_small_df(spark, zip(expected), "cell string")
    exprs = (
        cast_cell("cell", "int"),
        cast_cell("cell", "double"),
        narrowest_type_index("cell"),
    )
    for cell, as_int, as_double, type_index in cells_df.select(
        "cell", *exprs
    ).collect():
        assert repr((as_int, as_double, TYPE_WIDENING_ORDER[type_index])) == repr(
            expected[cell]
        )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    row = make_transaction(name_orig="C1, Ltd", is_fraud=1)
    exports_dir = tmp_path / "exports"
    header, record = to_csv_lines([row])
    write_lines(
        exports_dir / "windows.csv", ["\ufeff" + header, record], line_end="\r\n"
    )
    write_lines(
        exports_dir / "march" / "reversed.csv",
        to_csv_lines([row], LABELLED_FIELDS[::-1]),
    )
    (exports_dir / "packed.csv.gz").write_bytes(
        gzip.compress(f"note,{header}\nhi,{record}".encode())
    )

    table_df = load_exports(spark, str(exports_dir), str(tmp_path / "table"))
    loaded = [
        record.asDict() for record in table_df.select(*COLUMNS, "damaged").collect()
    ]
    assert loaded == [row | {"damaged": False}] * 3


def test_malformed_records_are_flagged_and_keep_valid_fields(spark, tmp_path):
    header, record = to_csv_lines([make_transaction()])
    bad_amount = record.replace("40.0", "forty")
    blank_amount = record.replace("40.0", "")
    lines = [
        header,
        record,
        "",
        "  ",
        blank_amount,
        bad_amount,
        "25,PAYMENT",
        record + ",extra",
        header,
    ]
    records_df = parse_records(
        read_csv_lines(spark, write_lines(tmp_path / "a.csv", lines))
    )
    assert records_df.select("step", "amount", "is_fraud", "damaged").collect() == [
        (25, 40.0, 0, False),
        (25, None, 0, False),
        (25, None, 0, True),
        (25, None, None, True),
        (25, 40.0, 0, True),
        (None, None, None, True),
    ]


def test_large_file_is_split_across_partitions(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 10_000)
    rows = make_separable_transactions(1000)
    records_df = parse_records(
        read_csv_lines(spark, write_lines(tmp_path / "a.csv", to_csv_lines(rows)))
    )
    loaded = records_df.withColumn("task", spark_partition_id()).collect()
    amount_by_line = {
        line_no: row["amount"] for line_no, row in enumerate(rows, start=2)
    }
    assert {row.line_no: row.amount for row in loaded} == amount_by_line
    assert len({row.row_id for row in loaded}) == len(rows)
    assert len({row.task for row in loaded}) > 3


def test_csv_files_and_archive_table_yield_same_records(spark, awkward_dir, tmp_path):
    for name, lines in awkward_data.generate_csv_exports().items():
        write_lines(tmp_path / name, lines)

    def collect_records(path):
        return sorted(map(repr, parse_records(read_csv_lines(spark, path)).collect()))

    archived = collect_records(table_path(awkward_dir, "history_csv"))
    assert (
        collect_records(str(tmp_path))
        == collect_records(f"{tmp_path}/*.csv")
        == archived
    )


def test_header_filter_scans_only_first_splits(spark, tmp_path, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    lines_df = read_csv_lines(
        spark, write_lines(tmp_path / "a.csv", to_csv_lines([make_transaction()]))
    )
    assert "EqualTo(split_start,0)" in get_physical_plan(lines_df.filter("is_header"))
    assert lines_df.filter("is_header")["file_name", "line_no"].collect() == [
        ("a.csv", 1)
    ]


def test_inferred_types_match_spark_csv_reader(spark, tmp_path):
    rows = [
        make_transaction(is_fraud=None),
        make_transaction(is_fraud=None, step=2**40, amount="n/a"),
    ]
    csv_path = write_lines(tmp_path / "a.csv", to_csv_lines(rows))
    inferred_df = infer_column_types(read_csv_lines(spark, csv_path)).orderBy(
        "column_pos"
    )
    expected = spark.read.csv(csv_path, header=True, inferSchema=True).dtypes
    assert inferred_df.select("column_name", "inferred_type").collect() == expected


def test_missing_header_fails_job(spark, tmp_path):
    csv_path = write_lines(
        tmp_path / "headless.csv", to_csv_lines([make_transaction()])[1:]
    )
    with pytest.raises(Exception, match="headless.csv has no header"):
        parse_records(read_csv_lines(spark, csv_path)).collect()


def test_reload_overwrites_table(spark, tmp_path):
    for size in (3, 2):
        csv_path = write_lines(
            tmp_path / f"{size}.csv", to_csv_lines([make_transaction()] * size)
        )
        assert load_exports(spark, csv_path, str(tmp_path / "table")).count() == size


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        load_exports(spark, str(tmp_path / "nowhere"), str(tmp_path / "table"))


def test_load_refuses_to_overwrite_input(spark, tmp_path):
    csv_path = write_lines(tmp_path / "a.csv", to_csv_lines([make_transaction()]))
    with pytest.raises(SettingsError, match="would destroy"):
        load_exports(spark, csv_path, str(tmp_path))
    assert Path(csv_path).exists()


@pytest.mark.parametrize("table", ["documents", "documents/notes.txt"])
def test_load_refuses_to_overwrite_non_job_output(spark, tmp_path, table):
    csv_path = write_lines(tmp_path / "a.csv", to_csv_lines([make_transaction()]))
    write_lines(tmp_path / "documents" / "notes.txt", ["keep me"])
    with pytest.raises(SettingsError, match="no job has written"):
        load_exports(spark, csv_path, str(tmp_path / table))
    assert (tmp_path / "documents" / "notes.txt").read_text() == "keep me\n"
