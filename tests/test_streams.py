"""Tests for streaming jobs across restarts, crashes and different micro-batch boundaries."""

import json
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, lit

from tests import awkward_data
from tests.builders import (
    AMOUNT_MODEL,
    to_csv_lines,
    frame,
    label,
    message,
    payload,
    get_physical_plan,
    make_transaction,
    write_lines,
    write_table,
)
from tests.sql_comparison import assert_matches_sql
from txnscore import filesystem
from txnscore.errors import SettingsError
from txnscore.frames import create_small_df
from txnscore.model.scoring import score_messages
from txnscore.operators.messages import decode_results
from txnscore.plans.definitions import SqlDefinitions
from txnscore.schema import LABELLED_FIELDS
from txnscore.sources import stream_tables
from txnscore.sources.channels import open_channel
from txnscore.sources.model_store import catalog_entry, save_model
from txnscore.sources.stream_tables import AppendTable, KeyedTable, LookupTable
from txnscore.sources.tables import table_path
from txnscore.streaming import labels, patterns, scorer, totals
from txnscore.streaming.csv_watch import start_csv_scorer
from txnscore.streaming.feed import AVAILABLE_NOW, Subscription, TriggerConfig

DEFINITIONS = SqlDefinitions()


class StreamHarness:
    """Manages the source message table, checkpoint and output of one streaming job under test."""

    def __init__(self, spark, folder: Path, model: str):
        self.spark = spark
        self.folder = folder
        self.model = model
        self.feed = Subscription(
            str(folder / "in.parquet"),
            str(folder / "progress"),
            "earliest",
            AVAILABLE_NOW,
        )
        self.output = str(folder / "output")
        self.labels = str(folder / "labels")

    def deliver(self, *messages: dict) -> None:
        path = Path(self.feed.source, f"{messages[0]['msg_id']}.parquet")
        write_table(path, "raw_transactions", messages)

    def run(self, start, **settings) -> None:
        start(
            self.spark, self.feed, self.model, output=self.output, **settings
        ).awaitTermination()

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between batch output and commit."""
        commits_dir = Path(self.feed.progress, "commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def run_with_a_crash(self, start, **settings) -> None:
        """Process the edge-case data in three batches, replaying the second after a simulated crash."""
        messages, pending_labels = awkward_data.messages(), awkward_data.labels()
        for batch_id, (start_index, end_index) in enumerate(
            pairwise((0, 171, 180, len(messages)))
        ):
            self.deliver(*messages[start_index:end_index])
            next_logged_at = [
                row["logged_at"] for row in messages[end_index : end_index + 1]
            ]
            batch_labels = [
                row
                for row in pending_labels
                if not next_logged_at or row["confirmed_at"] < next_logged_at[0]
            ]
            write_table(
                f"{self.labels}/{batch_id}.parquet", "message_labels", batch_labels
            )
            pending_labels = pending_labels[len(batch_labels) :]
            self.run(start, **settings)
            if batch_id == 1:
                self.forget_last_commit()

    def sent(self, key: str) -> list:
        """Return the sorted values of `key` across all output payloads."""
        messages = open_channel(self.output).read(self.spark).collect()
        return sorted(json.loads(row.payload)[key] for row in messages)


@pytest.fixture(scope="module")
def amount_model(spark, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("model"))
    save_model(spark, AMOUNT_MODEL, location)
    return location


@pytest.fixture
def stream(spark, tmp_path, amount_model):
    return StreamHarness(spark, tmp_path, amount_model)


class TestCrashRecoveryPreservesResults:
    @pytest.fixture
    def stream(self, spark, tmp_path, awkward_dir):
        return StreamHarness(spark, tmp_path, catalog_entry(awkward_dir, "live"))

    @pytest.fixture
    def assert_is(self, awkward_dir):
        return lambda query_name, result_df: assert_matches_sql(
            result_df, DEFINITIONS[query_name], awkward_dir
        )

    def test_scored_messages(self, spark, stream, assert_is):
        stream.run_with_a_crash(scorer.start_scorer)
        assert_is(
            "score_message_stream",
            decode_results(open_channel(stream.output).read(spark)),
        )

    def test_quarantine(self, spark, stream):
        quarantine_path = str(stream.folder / "quarantine")
        stream.run_with_a_crash(
            scorer.start_scorer_with_quarantine, quarantine=quarantine_path
        )
        payloads = {row["msg_id"]: row["payload"] for row in awkward_data.messages()}
        scored_rows, quarantined_rows = (
            AppendTable(path).read(spark).collect()
            for path in (stream.output, quarantine_path)
        )
        assert sorted(row.msg_id for row in scored_rows + quarantined_rows) == sorted(
            payloads
        )
        assert quarantined_rows and all(
            row.payload == payloads[row.msg_id] for row in quarantined_rows
        )

    @pytest.mark.usefixtures("without_broadcasts")
    def test_alerts(self, spark, stream, assert_is, awkward_dir, monkeypatch):
        monkeypatch.setattr(scorer, "RECEIVER_SHELF_BYTES", 1000)
        history_path = table_path(awkward_dir, "txn_history")
        stream.run_with_a_crash(scorer.start_alert_stream, history=history_path)
        assert_is("stream_alerts", AppendTable(stream.output).read(spark))

    def test_step_totals(self, spark, stream, assert_is):
        stream.run_with_a_crash(totals.start_step_totals)
        assert_is(
            "stream_step_totals", totals.step_totals_table(stream.output).read(spark)
        )

    def test_receiver_risk(self, spark, stream, assert_is):
        stream.run_with_a_crash(totals.start_receiver_risk)
        assert_is(
            "stream_receiver_risk",
            totals.receiver_risk_table(stream.output).read(spark),
        )

    def test_shadow_scoring(self, spark, stream, assert_is, awkward_dir):
        candidate_location = catalog_entry(awkward_dir, "candidate")
        comparison_path = f"{stream.folder}/compared"
        job = totals.start_shadow_scoring
        stream.run_with_a_crash(
            job, candidate_location=candidate_location, comparison=comparison_path
        )
        assert_is(
            "stream_shadow_scoring",
            totals.read_shadow_comparison(spark, comparison_path),
        )
        assert_is(
            "score_message_stream",
            AppendTable(stream.output).read(spark).drop("msg_id"),
        )

    def test_deduplication(self, spark, stream, assert_is):
        stream.run_with_a_crash(patterns.start_repeat_suppression)
        assert_is("stream_repeat_suppression", AppendTable(stream.output).read(spark))

    def test_alert_bursts(self, spark, stream, assert_is):
        stream.run_with_a_crash(patterns.start_alert_bursts)
        bursts_df = patterns.read_alert_bursts(spark, stream.output)
        assert_is("stream_alert_bursts", bursts_df)

    def test_cashout_pairs(self, spark, stream, assert_is):
        stream.run_with_a_crash(patterns.start_cashout_pairs)
        assert_is("stream_transfer_cashout", AppendTable(stream.output).read(spark))

    def test_live_precision(self, spark, stream, assert_is):
        stream.run_with_a_crash(labels.start_live_precision, labels=stream.labels)
        metrics_df = labels.live_precision_table(stream.output).read(spark)
        assert_is("live_precision_by_label_delay", metrics_df)

    def test_fraud_watchlist(self, spark, stream, assert_is):
        stream.run_with_a_crash(labels.start_fraud_watchlist, labels=stream.labels)
        assert_is("stream_fraud_watchlist", AppendTable(stream.output).read(spark))


def test_partially_failed_batch_is_fully_reprocessed(stream):
    for first_id in (0, 2):
        stream.deliver(
            message(first_id, make_transaction()),
            message(first_id + 1, make_transaction()),
        )
    failing_expr = expr("if(msg_id = 3, raise_error('power cut'), msg_id) AS msg_id")
    with pytest.raises(StreamingQueryException, match="power cut"):
        stream.run(scorer.start_scorer, extra=[failing_expr])
    stream.run(scorer.start_scorer, extra=["msg_id"])
    assert stream.sent("msg_id") == [0, 1, 2, 3]


def test_starting_from_latest_skips_backlog_on_first_run_only(stream):
    stream.feed = replace(stream.feed, first_start="latest")
    for msg_id in range(3):
        stream.deliver(message(msg_id, make_transaction(), minutes=-msg_id))
        stream.run(scorer.start_scorer, extra=["msg_id"])
    assert stream.sent("msg_id") == [1, 2]


def test_restart_applies_updated_model_to_new_messages_only(spark, stream):
    stream.model = str(stream.folder / "model")
    for msg_id, model_name in enumerate(("first", "second")):
        save_model(spark, AMOUNT_MODEL.renamed(model_name), stream.model)
        stream.deliver(message(msg_id, make_transaction()))
        stream.run(scorer.start_scorer, extra=["model_name"])
    assert stream.sent("model_name") == ["first", "second"]


def test_batch_limit_splits_input_into_micro_batches(stream):
    stream.feed = replace(
        stream.feed, pace=TriggerConfig(until_drained=True, batch_limit=1)
    )
    for msg_id in range(3):
        stream.deliver(message(msg_id, make_transaction()))
    stream.run(scorer.start_scorer, extra=["msg_id"])
    assert stream.sent("msg_id") == [0, 1, 2]
    assert Path(stream.feed.progress, "commits", "2").exists()


@pytest.mark.parametrize(
    "start", [scorer.start_scorer, patterns.start_repeat_suppression]
)
def test_new_checkpoint_cannot_reuse_existing_output(stream, start):
    stream.deliver(message(0, make_transaction()))
    stream.run(start)
    stream.feed = replace(stream.feed, progress=str(stream.folder / "other progress"))
    with pytest.raises(SettingsError, match="written with other progress"):
        stream.run(start)


def test_deduplication_keeps_earliest_message_regardless_of_number_format(
    spark, stream
):
    txn = make_transaction(txn_type=None, old_balance_dest=0.0)
    equivalent_txn = txn | {"amount": 40, "old_balance_dest": -0.0}
    stream.deliver(
        message(5, txn, 2), message(9, equivalent_txn, 1), message(7, txn, 1)
    )
    stream.run(patterns.start_repeat_suppression)
    distinct_txn = txn | {"is_flagged_fraud": None}
    stream.deliver(
        message(1, equivalent_txn, 1_000_000), message(2, distinct_txn, 1_000_000)
    )
    stream.run(patterns.start_repeat_suppression)
    assert sorted(
        row.msg_id for row in AppendTable(stream.output).read(spark).collect()
    ) == [2, 7]


def test_gap_of_exactly_one_hour_extends_burst_across_batches(spark, stream):
    alert = make_transaction(amount=500.0)
    for batch_minutes in ([0, 60], [120, 180.001]):
        stream.deliver(
            *(message(int(minutes), alert, minutes) for minutes in batch_minutes)
        )
        stream.run(patterns.start_alert_bursts)
    bursts_df = patterns.read_alert_bursts(spark, stream.output)
    assert [row.alert_count for row in bursts_df.orderBy("first_at").collect()] == [
        3,
        1,
    ]


def test_cashouts_match_zero_to_six_hours_after_transfer_in_any_arrival_order(
    spark, stream
):
    transfer = make_transaction(txn_type="TRANSFER", name_dest="C9")
    cashout = make_transaction(txn_type="CASH_OUT", name_orig="C9")
    batches = (
        [message(0, cashout, 299.999), message(1, cashout, 300)],
        [message(2, transfer, 300), message(3, cashout | {"amount": 41.0}, 660)],
        [message(4, cashout, 660), message(5, cashout, 660.001)],
    )
    for batch in batches:
        stream.deliver(*batch)
        stream.run(patterns.start_cashout_pairs)
    pairs = AppendTable(stream.output).read(spark).collect()
    assert sorted(pair[:2] for pair in pairs) == [(2, 1), (2, 4)]


def test_late_arriving_alert_merges_two_bursts(spark, stream):
    for batch_minutes in ([0, 120, 9000], [60]):
        stream.deliver(
            *(
                message(minutes, make_transaction(amount=500.0), minutes)
                for minutes in batch_minutes
            )
        )
        stream.run(patterns.start_alert_bursts)
    bursts_df = patterns.read_alert_bursts(spark, stream.output)
    assert [row.alert_count for row in bursts_df.orderBy("first_at").collect()] == [
        3,
        1,
    ]


def test_late_arriving_cashout_matches_transfer_without_rewriting_state_files(
    spark, stream
):
    transfer = make_transaction(txn_type="TRANSFER", name_dest="C9")
    cashout = make_transaction(txn_type="CASH_OUT", name_orig="C9")
    state_files = set()
    for msg in (
        message(0, transfer),
        message(1, transfer, 9000),
        message(2, cashout, 5),
    ):
        stream.deliver(msg)
        stream.run(patterns.start_cashout_pairs)
        assert state_files < (
            state_files := set(Path(stream.feed.progress, "legs").rglob("*.parquet"))
        )
    assert [pair[:2] for pair in AppendTable(stream.output).read(spark).collect()] == [
        (0, 2)
    ]


def test_cashout_pairing_rejects_messages_without_msg_id(stream):
    write_lines(
        stream.folder / "lines" / "a.json",
        [payload(make_transaction(txn_type="TRANSFER"))],
    )
    stream.feed = replace(stream.feed, source=str(stream.folder / "lines"))
    with pytest.raises(StreamingQueryException, match="without a msg_id"):
        stream.run(patterns.start_cashout_pairs)


def test_label_can_arrive_before_message_and_reversal_corrects_counts(spark, stream):
    def run_batch_and_get_counts(
        batch_id: int, messages: list[dict], batch_labels: list[dict]
    ) -> dict:
        stream.deliver(*messages, message(100 + batch_id, "unreadable"))
        write_table(
            f"{stream.labels}/{batch_id}.parquet", "message_labels", batch_labels
        )
        stream.run(labels.start_live_precision, labels=stream.labels)
        rows = labels.live_precision_table(stream.output).read(spark).collect()
        return {row.delay_hours: (row.unlabelled_count, row.tp, row.fp) for row in rows}

    assert run_batch_and_get_counts(0, [], [label(1, 1, minutes=360)]) == {}
    counts = run_batch_and_get_counts(
        1, [message(1, make_transaction(amount=500.0))], []
    )
    assert (counts[1], counts[6], counts[None]) == ((1, 0, 0), (0, 1, 0), (0, 1, 0))
    counts = run_batch_and_get_counts(2, [], [label(1, 0, minutes=361)])
    assert (counts[6], counts[24], counts[None]) == ((0, 1, 0), (0, 0, 1), (0, 0, 1))


@pytest.mark.parametrize("aggregate", [patterns.first_copies, totals.receiver_risk])
def test_stateful_aggregations_use_hash_aggregate_without_sort(spark, aggregate):
    scored_df = score_messages(
        frame(spark, "raw_transactions", awkward_data.messages()), AMOUNT_MODEL
    )
    plan = get_physical_plan(aggregate(scored_df))
    assert "HashAggregate" in plan and "Sort" not in plan


def test_lookup_reads_only_matching_partitions(spark, tmp_path):
    table = LookupTable(str(tmp_path / "table"), ["id"], "id DIV 10")
    ids_df = spark.range(50)
    table.remember(ids_df, 0)
    matched_df = table.recall(
        ids_df.filter("id IN (12, 17)"), ids_df, 1, str(tmp_path / "scratch")
    )
    assert sorted(matched_df.collect()) == [(12,), (17,)]
    assert all(
        "shelf=1/" in file for file in matched_df.inputFiles() if "/table/" in file
    )


def test_snapshots_limit_directories_read_per_partition_despite_batch_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_tables, "SNAPSHOT_EVERY", 3)
    table = LookupTable(str(tmp_path / "table"), ["id"], "id")
    scratch_dir = str(tmp_path / "scratch")
    for batch_id in [0, 1, 2, 2, 3, 3, 4, 5, 6, 7]:
        batch_df = spark.range(2).withColumn("batch", lit(batch_id))
        result_df = table.with_earlier(batch_df, batch_id, scratch_dir)
        expected = [
            (key, n, n == batch_id) for key in range(2) for n in range(batch_id + 1)
        ]
        assert sorted(result_df.collect()) == expected
    assert (
        len(
            {
                Path(file).parent
                for file in result_df.inputFiles()
                if "/shelf=0/" in file
            }
        )
        == 3
    )


def test_append_table_reads_only_committed_batches_and_compacts_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_tables, "SNAPSHOT_EVERY", 3)
    table = AppendTable(str(tmp_path))
    for batch_id in range(4):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    files = table.read(spark).inputFiles()
    table.append(spark.range(3, 4), 3)
    monkeypatch.setattr(filesystem, "commit_folder", lambda *_: None)
    table.append(spark.range(4, 5), 4)
    assert sorted(table.read(spark).collect()) == [(0,), (1,), (2,), (3,)]
    assert table.read(spark).inputFiles() == files
    assert len({Path(file).parent for file in files}) == 2


def test_keyed_table_reads_are_consistent_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_tables, "SNAPSHOT_EVERY", 2)
    table = KeyedTable(str(tmp_path), ["key"])
    expected = {}
    for batch_id, updates in enumerate(
        [{"a": 1, None: 1}, {None: 2}, {"b": 3}, {}, {"a": 5}]
    ):
        table.upsert(
            create_small_df(spark, updates.items(), "key string, value int"), batch_id
        )
        expected |= updates
        rows = table.read(spark).collect()
        assert len(rows) == len(expected) and dict(rows) == expected


def test_each_landing_csv_file_is_scored_once(spark, tmp_path, amount_model):
    landing_dir, checkpoint_dir, output_dir = (
        str(tmp_path / name) for name in ("in", "progress", "scores")
    )

    def run_scorer():
        start_csv_scorer(
            spark, landing_dir, checkpoint_dir, amount_model, output_dir, AVAILABLE_NOW
        ).awaitTermination()
        rows = AppendTable(output_dir).read(spark).collect()
        return sorted((Path(row.file_name).name, row.fraud_probability) for row in rows)

    rows = [
        make_transaction(amount=500.0, name_dest="unknown"),
        make_transaction(amount=None),
    ]
    write_lines(Path(landing_dir, "a.csv"), to_csv_lines(rows))
    assert run_scorer() == [("a.csv", 0.9)]
    write_lines(
        Path(landing_dir, "b.csv"),
        to_csv_lines([make_transaction()], LABELLED_FIELDS[::-1]),
    )
    assert run_scorer() == run_scorer() == [("a.csv", 0.9), ("b.csv", 0.1)]
