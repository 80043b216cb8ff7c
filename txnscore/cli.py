"""Command-line interface. Spark configuration comes from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnscore import filesystem
from txnscore.errors import TxnScoreError
from txnscore.jobs.confirming import (
    to_history_schema,
    merge_confirmed_labels,
    read_confirmed_history,
)
from txnscore.jobs.loading import load_exports
from txnscore.jobs.publishing import publish_lines, publish_transactions
from txnscore.jobs.scoring import merge_message_scores, score_table
from txnscore.jobs.training import (
    promote_if_better,
    train_for_mllib,
    train_from_exports,
    train_portable,
    tune_forest,
)
from txnscore.model.mllib import ForestSettings
from txnscore.plans.listing import all_queries
from txnscore.sources.channels import open_channel
from txnscore.sources.model_store import load_model, save_model
from txnscore.sources.pipeline_files import export_model
from txnscore.sources.tables import read_history
from txnscore.streaming import labels, patterns, scorer, totals
from txnscore.streaming.csv_watch import start_csv_scorer
from txnscore.streaming.feed import Subscription, TriggerConfig

logger = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 120
_LOG_INTERVAL_SECONDS = 10

_CHANNEL_HELP = (
    "kafka://host:port/topic, a folder of JSON lines or a .parquet message table"
)
_MODEL_HELP = "a model location, CATALOG#NAME or a saved MLlib PipelineModel"
_EXPORTS_HELP = "CSV files with headers, or a .parquet table of their lines"
_HISTORY_HELP = "a typed Parquet table, as load-csv writes it"
_LABELS_HELP = "a Parquet table of msg_id, is_fraud and confirmed_at"
_PIPELINE_HELP = "new folder, or a saved PipelineModel to replace"

# Maps each job that reads the message stream to its start function and its required options other
# than the source. Option names must match the start function's parameter names.
_MESSAGE_JOBS: dict[str, tuple[Callable[..., StreamingQuery], dict[str, str]]] = {
    "score-stream": (
        scorer.start_scorer,
        {"model_location": _MODEL_HELP, "output": _CHANNEL_HELP},
    ),
    "stream-features": (
        scorer.start_feature_stream,
        {"output": "table of decoded messages"},
    ),
    "stream-quarantine": (
        scorer.start_scorer_with_quarantine,
        {
            "model_location": _MODEL_HELP,
            "output": "table of scores",
            "quarantine": "table of the rest",
        },
    ),
    "stream-alerts": (
        scorer.start_alert_stream,
        {
            "model_location": _MODEL_HELP,
            "history": _HISTORY_HELP,
            "output": "table of alerts",
        },
    ),
    "stream-step-totals": (
        totals.start_step_totals,
        {"model_location": _MODEL_HELP, "output": "keyed table of totals"},
    ),
    "stream-receiver-risk": (
        totals.start_receiver_risk,
        {"model_location": _MODEL_HELP, "output": "keyed table of receivers"},
    ),
    "stream-shadow": (
        totals.start_shadow_scoring,
        {
            "model_location": _MODEL_HELP,
            "candidate_location": _MODEL_HELP,
            "output": "table of the live model's verdicts",
            "comparison": "table of agreement subtotals",
        },
    ),
    "stream-first-copies": (
        patterns.start_repeat_suppression,
        {"model_location": _MODEL_HELP, "output": "table of scores"},
    ),
    "stream-bursts": (
        patterns.start_alert_bursts,
        {"model_location": _MODEL_HELP, "output": "table of bursts"},
    ),
    "stream-cashouts": (
        patterns.start_cashout_pairs,
        {"model_location": _MODEL_HELP, "output": "table of pairs"},
    ),
    "stream-precision": (
        labels.start_live_precision,
        {
            "model_location": _MODEL_HELP,
            "labels": _LABELS_HELP,
            "output": "keyed table of measures",
        },
    ),
    "stream-watchlist": (
        labels.start_fraud_watchlist,
        {
            "model_location": _MODEL_HELP,
            "labels": _LABELS_HELP,
            "output": "table of flagged messages",
        },
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("txnscore").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"txnscore {args.command}").getOrCreate()
    try:
        args.run(spark, args)
    except (TxnScoreError, AnalysisException) as error:
        print(f"txnscore {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "txnscore", description="Score payments for fraud with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        doc_source: Callable | None = None,
        **required_options: str,
    ):
        summary = _get_docstring_summary(doc_source or handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option, help_text in required_options.items():
            flag = "--" + option.removesuffix("_location")
            subparser.add_argument(
                flag, dest=option, required=True, metavar="LOCATION", help=help_text
            )
        return subparser

    add_command("load-csv", _load_csv, input=_EXPORTS_HELP, output="table to replace")
    train = add_command(
        "train",
        _train,
        input=_EXPORTS_HELP,
        model="model location",
        sample="folder to replace",
    )
    train.add_argument(
        "--portable", action="store_true", help="save a PipelineModel instead"
    )
    _add_forest_options(train)
    _add_forest_options(
        add_command(
            "train-mllib", _train_mllib, history=_HISTORY_HELP, model=_PIPELINE_HELP
        )
    )
    add_command("tune", _tune, history=_HISTORY_HELP, model="model location")
    promote = add_command(
        "promote",
        _promote,
        history=_HISTORY_HELP,
        model="model location that is served",
    )
    promote.add_argument(
        "--first-test-step", type=int, required=True, help="earlier steps train"
    )
    add_command("deploy", _deploy, model=_MODEL_HELP, to="model location")
    add_command("export-model", _export_model, model=_MODEL_HELP, to=_PIPELINE_HELP)
    publish = add_command(
        "publish", _publish, input="JSON-lines files", destination=_CHANNEL_HELP
    )
    publish.add_argument(
        "--rejects", metavar="LOCATION", help="table of skipped lines to replace"
    )
    add_command("replay", _replay, history=_HISTORY_HELP, destination=_CHANNEL_HELP)
    add_command(
        "score-table",
        _score_table,
        input=_HISTORY_HELP,
        model=_MODEL_HELP,
        output="table to replace",
    )
    add_command(
        "merge-scores",
        _merge_scores,
        source=_CHANNEL_HELP,
        model=_MODEL_HELP,
        table="score table",
    )
    confirm = add_command(
        "confirm",
        _confirm_labels,
        source=_CHANNEL_HELP,
        labels=_LABELS_HELP,
        table="verdict table",
    )
    confirm.add_argument(
        "--history", metavar="LOCATION", help="table for training to replace"
    )

    score_csv = add_command(
        "score-csv",
        _score_csv,
        folder="watched folder",
        model=_MODEL_HELP,
        output="table",
    )
    _add_stream_options(score_csv)
    for name, (start_query, required_options) in _MESSAGE_JOBS.items():
        job = add_command(
            name,
            _run_message_job,
            start_query,
            source=_CHANNEL_HELP,
            **required_options,
        )
        job.add_argument(
            "--first-start",
            choices=("latest", "earliest"),
            default=Subscription.first_start,
        )
        _add_stream_options(job)
    subparsers.choices["score-stream"].add_argument(
        "--extra",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="more keys, such as msg_id",
    )

    report = add_command("report", _run_report, data="folder that holds the tables")
    queries = all_queries()
    report.formatter_class = argparse.RawDescriptionHelpFormatter
    report.epilog = "\n".join(
        f"{name}\n    {_get_docstring_summary(query)}"
        for name, query in queries.items()
    )
    report.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    report.add_argument(
        "--output", metavar="LOCATION", help="new table; else rows are shown"
    )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_forest_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--trees", type=int, default=ForestSettings.tree_count)
    parser.add_argument("--depth", type=int, default=ForestSettings.max_depth)
    parser.add_argument("--seed", type=int, default=ForestSettings.seed)


def _build_forest_settings(args: argparse.Namespace) -> ForestSettings:
    return ForestSettings(args.trees, args.depth, seed=args.seed)


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--progress", required=True, metavar="LOCATION", help="kept for restarts"
    )
    parser.add_argument(
        "--interval", default=TriggerConfig.interval, help="time between micro-batches"
    )
    parser.add_argument(
        "--until-drained", action="store_true", help="stop once caught up"
    )
    parser.add_argument(
        "--batch-limit", type=int, help="most messages, or files, per micro-batch"
    )


def _build_trigger_settings(args: argparse.Namespace) -> TriggerConfig:
    return TriggerConfig(args.interval, args.until_drained, args.batch_limit)


def _monitor_stream(query: StreamingQuery) -> None:
    """Wait for a streaming query to terminate, logging each non-empty micro-batch."""
    last_logged_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(_LOG_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            if progress.batchId > last_logged_batch_id and progress.numInputRows:
                counts = {"read": progress.numInputRows}
                for metrics in progress.observedMetrics.values():
                    counts |= metrics.asDict()
                summary = ", ".join(f"{count} {name}" for name, count in counts.items())
                logger.info("Batch %d: %s", progress.batchId, summary)
                last_logged_batch_id = progress.batchId


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load labelled CSV exports into one typed table."""
    load_exports(spark, args.input, args.output).groupBy("damaged").count().show()


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model on labelled CSV exports, save it and export sample frauds."""
    locations = args.input, args.model, args.sample
    if args.portable:
        predictions_df = train_portable(spark, *locations, _build_forest_settings(args))
        predictions_df.select("accuracy", "weighted_f1").limit(1).show(vertical=True)
    else:
        train_from_exports(spark, *locations, _build_forest_settings(args)).show(
            vertical=True
        )


def _train_mllib(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit native MLlib stages on a full history table and save them as a PipelineModel."""
    train_for_mllib(
        read_history(spark, args.history), args.model, _build_forest_settings(args)
    )


def _tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune the forest's tree count and depth by cross-validation and save the best model."""
    tune_forest(read_history(spark, args.history), args.model).show()


def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain, and replace the served model only if the new one is better."""
    history = read_history(spark, args.history)
    promote_if_better(history, args.model, args.first_test_step).show()


def _deploy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deploy a model to a serving location; scorers load it when they restart."""
    save_model(spark, load_model(spark, args.model), args.to)


def _export_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a saved model as a PipelineModel with identical scores, for Scala scorers."""
    export_model(spark, load_model(spark, args.model), args.to)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate stored JSON lines and publish the valid ones."""
    publish_lines(spark, args.input, args.destination, args.rejects)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every row of a history table as an unlabelled message."""
    publish_transactions(read_history(spark, args.history), args.destination)


def _score_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a whole transaction table."""
    score_table(spark, args.input, args.model, args.output)


def _merge_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a channel's messages and upsert them into a score table."""
    messages = open_channel(args.source).read(spark)
    changed_count = merge_message_scores(
        messages, load_model(spark, args.model), args.table
    )
    print(f"{changed_count} rows changed")


def _confirm_labels(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store transactions with confirmed labels as history for the next training run."""
    messages = open_channel(args.source).read(spark)
    labels_df = spark.read.parquet(args.labels)
    print(
        f"The table has version {merge_confirmed_labels(messages, labels_df, args.table)}"
    )
    if args.history:
        inputs = args.source, args.labels, args.table
        filesystem.require_replaceable(spark, args.history, *inputs)
        history = to_history_schema(read_confirmed_history(spark, args.table))
        history.write.mode("overwrite").parquet(args.history)


def _score_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score CSV exports as they arrive in a folder, processing each file once."""
    locations = args.folder, args.progress, args.model, args.output
    _monitor_stream(start_csv_scorer(spark, *locations, _build_trigger_settings(args)))


def _run_message_job(spark: SparkSession, args: argparse.Namespace) -> None:
    start_query, required_options = _MESSAGE_JOBS[args.command]
    option_names = *required_options, "extra"
    job_kwargs = {name: getattr(args, name) for name in option_names if name in args}
    subscription = Subscription(
        args.source, args.progress, args.first_start, _build_trigger_settings(args)
    )
    _monitor_stream(start_query(spark, subscription, **job_kwargs))


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the built-in queries over a data folder."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)
