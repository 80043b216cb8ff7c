"""End-to-end tests for the command-line interface."""

import json

import pytest
from pyspark.ml import PipelineModel

from tests.builders import (
    AMOUNT_MODEL,
    to_csv_lines,
    make_separable_transactions,
    message,
    make_transaction,
    write_lines,
    write_table,
    read_output_lines,
)
from txnscore.cli import main
from txnscore.sources.model_store import catalog_entry, save_model
from txnscore.sources.tables import read_table, table_path
from txnscore.streaming.patterns import read_alert_bursts
from txnscore.streaming.totals import step_totals_table

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str, *flags: str, **options: object) -> int:
    option_args = (
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    )
    return main([command, *flags, *option_args])


def test_train_publish_and_score(tmp_path, caplog):
    csv_path = write_lines(
        tmp_path / "march.csv", to_csv_lines(make_separable_transactions(700))
    )
    model, sample, source, output = (
        tmp_path / name for name in ("model", "sample", "in", "out")
    )
    stream_opts = {
        "source": source,
        "progress": tmp_path / "progress",
        "first_start": "earliest",
    }

    assert run("train", input=csv_path, model=model, sample=sample, trees=20) == 0
    assert run("publish", input=sample, destination=source) == 0
    assert (
        run(
            "score-stream", "--until-drained", model=model, output=output, **stream_opts
        )
        == 0
    )

    alerts = [
        json.loads(line)["fraud_prediction"] for line in read_output_lines(output)
    ]
    receivers = [json.loads(line)["nameDest"] for line in read_output_lines(source)]
    assert len(receivers) == 100
    assert len(alerts) == 100 - receivers.count("unknown")
    assert sum(alerts) > 0.9 * len(alerts)
    assert (
        f"Batch 0: 100 read, {len(alerts)} scored, {sum(alerts):.0f} alerts"
        in caplog.messages
    )


def test_load_deploy_score_and_replay(spark, tmp_path, awkward_dir):
    csv_path = write_lines(
        tmp_path / "march.csv", to_csv_lines(make_separable_transactions(30))
    )
    table, model, scores, source, totals = (
        str(tmp_path / name) for name in ("table", "model", "scores", "in", "totals")
    )
    stream_opts = {
        "source": source,
        "progress": tmp_path / "progress",
        "first_start": "earliest",
    }

    assert run("load-csv", input=csv_path, output=table) == 0
    assert run("deploy", model=catalog_entry(awkward_dir, "live"), to=model) == 0
    assert run("score-table", input=table, model=model, output=scores) == 0
    assert run("replay", history=table, destination=source) == 0
    assert (
        run(
            "stream-step-totals",
            "--until-drained",
            model=model,
            output=totals,
            **stream_opts,
        )
        == 0
    )

    assert spark.read.parquet(scores).count() == 30
    streamed_count = sum(
        row.message_count for row in step_totals_table(totals).read(spark).collect()
    )
    assert (
        streamed_count
        == spark.read.parquet(table).filter("name_dest != 'unknown'").count()
    )


def test_stateful_job_skips_backlog_and_processes_late_message(spark, tmp_path):
    save_model(spark, AMOUNT_MODEL, model := str(tmp_path / "model"))
    source, output, progress = (
        str(tmp_path / name) for name in ("in.parquet", "out", "progress")
    )
    stream_opts = {
        "source": source,
        "model": model,
        "output": output,
        "progress": progress,
    }
    for msg_id, minutes in enumerate((0, 600, 300)):
        alert = message(msg_id, make_transaction(amount=500.0), minutes)
        write_table(f"{source}/{msg_id}.parquet", "raw_transactions", [alert])
        assert run("stream-bursts", "--until-drained", **stream_opts) == 0
    assert read_alert_bursts(spark, output).count() == 2


def test_export_overwrites_trained_portable_model(spark, tmp_path, awkward_dir):
    csv_path = write_lines(
        tmp_path / "march.csv", to_csv_lines(make_separable_transactions(300))
    )
    model = str(tmp_path / "model")
    sample = tmp_path / "sample"
    assert (
        run("train", "--portable", input=csv_path, model=model, sample=sample, trees=3)
        == 0
    )
    assert PipelineModel.load(model).stages[-1].getNumTrees == 3 and read_output_lines(
        sample
    )
    assert run("export-model", model=catalog_entry(awkward_dir, "live"), to=model) == 0
    assert PipelineModel.load(model).stages[-1].getNumTrees == 7


def test_confirm_writes_history_table(spark, tmp_path, awkward_dir):
    source, labels = (
        table_path(awkward_dir, n) for n in ("raw_transactions", "message_labels")
    )
    history = str(tmp_path / "history")
    assert (
        run(
            "confirm",
            source=source,
            labels=labels,
            table=tmp_path / "t",
            history=history,
        )
        == 0
    )
    confirmed_df = spark.read.parquet(history)
    assert confirmed_df.dtypes == read_table(spark, awkward_dir, "txn_history").dtypes
    assert confirmed_df.count() > 100


def test_report_prints_to_stdout_or_writes_parquet(
    spark, awkward_dir, tmp_path, capsys
):
    assert run("report", "class_counts", data=awkward_dir) == 0
    assert "sampling_ratio" in capsys.readouterr().out
    assert (
        run("report", "class_counts", data=awkward_dir, output=tmp_path / "report") == 0
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 1


def test_missing_input_exits_nonzero_with_one_line_error(tmp_path, capsys):
    missing_path = tmp_path / "absent"
    assert run("publish", input=missing_path, destination=tmp_path / "out") == 1
    assert (
        capsys.readouterr().err
        == f"txnscore publish: No JSON lines found at {missing_path}\n"
    )


def test_missing_table_is_reported_without_stack_trace(tmp_path, capsys):
    assert run("report", "class_counts", data=tmp_path) == 1
    (line,) = capsys.readouterr().err.splitlines()
    assert "txn_history.parquet" in line
