"""Test builders for transactions, messages, models and datasets. All values are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnscore.model.encoding import Encoding
from txnscore.model.forest import FraudModel, Node, Tree
from txnscore.operators.transactions import with_features
from txnscore.schema import FIELDS, LABELLED_FIELDS, Field
from txnscore.sources.tables import SCHEMAS, table_path

FIRST_LOGGED_AT = datetime(2024, 4, 1, tzinfo=UTC)

_DEFAULT_TRANSACTION = {
    "step": 25,
    "txn_type": "PAYMENT",
    "amount": 40.0,
    "name_orig": "C1",
    "old_balance_orig": 500.0,
    "new_balance_orig": 460.0,
    "name_dest": "M2",
    "old_balance_dest": 10.0,
    "new_balance_dest": 50.0,
    "is_flagged_fraud": 0,
    "is_fraud": 0,
}

# Predicts a fraud probability of 0.9 for amounts above 100 and 0.1 otherwise.
AMOUNT_MODEL = FraudModel(
    "live",
    Encoding(("PAYMENT",), ("CM",), (0.0,) * 9, (1.0, 200.0, *(1.0,) * 7)),
    (
        Tree(
            0,
            (Node(1, 0.5, 1, 2, 10.0, 10.0), Node.leaf(9.0, 1.0), Node.leaf(1.0, 9.0)),
        ),
    ),
)


def make_transaction(**overrides: object) -> dict:
    """Return the default legitimate payment with ``overrides`` applied."""
    return _DEFAULT_TRANSACTION | overrides


def make_separable_transactions(count: int, seed: int = 0) -> list[dict]:
    """Generate transactions labelled as fraud exactly when the amount exceeds 800 (about 20%)."""
    rng = random.Random(seed)
    return [
        make_transaction(
            step=rng.randrange(1, 744),
            txn_type=rng.choice(["PAYMENT", "PAYMENT", "TRANSFER", "CASH_OUT", None]),
            name_dest=rng.choice(["M2", "C3", "unknown"]),
            amount=(amount := round(rng.uniform(1, 1000), 2)),
            is_fraud=int(amount > 800),
        )
        for _ in range(count)
    ]


def to_history_rows(transactions: Iterable[dict]) -> list[dict]:
    """Convert transactions to ``txn_history`` rows with sequential row ids."""
    return [{"row_id": row_id, **fields} for row_id, fields in enumerate(transactions)]


def history(spark: SparkSession, transactions: Iterable[dict]) -> DataFrame:
    """Create a transaction history DataFrame with derived features."""
    return with_features(frame(spark, "txn_history", to_history_rows(transactions)))


def payload(fields: dict) -> str:
    """Serialize a transaction as a JSON message payload."""
    return json.dumps({field.wire_name: fields[field.column] for field in FIELDS})


def message(
    msg_id: int, content: dict | str | bytes | None, minutes: float = 0
) -> dict:
    """Build a ``raw_transactions`` row from a transaction or an arbitrary payload."""
    text = payload(content) if isinstance(content, dict) else content
    return {
        "msg_id": msg_id,
        "topic_partition": msg_id % 3,
        "topic_offset": msg_id // 3 * 2,
        "logged_at": FIRST_LOGGED_AT + timedelta(minutes=minutes),
        "payload": text.encode() if isinstance(text, str) else text,
    }


def label(msg_id: int, is_fraud: int | None, minutes: float) -> dict:
    """Build a ``message_labels`` row."""
    confirmed_at = FIRST_LOGGED_AT + timedelta(minutes=minutes)
    return {"msg_id": msg_id, "is_fraud": is_fraud, "confirmed_at": confirmed_at}


def to_csv_lines(
    transactions: Iterable[dict], field_order: Sequence[Field] = LABELLED_FIELDS
) -> list[str]:
    """Return a CSV header followed by one line per transaction."""

    def format_cell(value: object) -> str:
        text = "" if value is None else "NaN" if value != value else str(value)
        return f'"{text}"' if "," in text else text

    records = (
        ",".join(format_cell(row[field.column]) for field in field_order)
        for row in transactions
    )
    return [",".join(field.wire_name for field in field_order), *records]


def make_random_model(
    name: str, seed: int, type_labels: Sequence[str], depths: Sequence[int]
) -> FraudModel:
    """Build a forest of random splits, one tree per depth. Slot 5 and the last slot are constant."""
    rng = random.Random(seed)
    slot_max = (
        743.0,
        1000.0,
        2000.0,
        2000.0,
        2000.0,
        0.0,
        23.0,
        *[1.0] * (len(type_labels) + 2),
        0.0,
    )
    encoding = Encoding(
        tuple(type_labels), ("CC", "CM", "MM"), (0.0,) * len(slot_max), slot_max
    )

    def build_subtree(nodes: list[Node], remaining_depth: int) -> int:
        position = len(nodes)
        nodes.append(Node.leaf(rng.uniform(0.1, 9), rng.uniform(0.1, 9)))
        if remaining_depth and (not position or rng.random() < 0.9):
            left = build_subtree(nodes, remaining_depth - 1)
            right = build_subtree(nodes, remaining_depth - 1)
            split = rng.randrange(len(slot_max)), rng.choice(
                [0.0, 0.5, rng.random(), rng.random()]
            )
            nodes[position] = Node(*split, left, right, *nodes[position][-2:])
        return position

    trees = []
    for tree_index, depth in enumerate(depths):
        nodes: list[Node] = []
        build_subtree(nodes, depth)
        trees.append(Tree(seed * 1000 + tree_index, tuple(nodes)))
    return FraudModel(name, encoding, tuple(trees))


def frame(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def write_table(path: Path | str, table_name: str, rows: Sequence[dict]) -> str:
    """Write rows to a Parquet file using the named table's schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)
    return str(path)


def write_data_folder(
    folder: Path, models: Sequence[FraudModel], **tables: list[dict]
) -> str:
    """Write the models and tables to ``folder``. Omitted tables are written empty."""
    tables["fraud_models"] = [
        {"model_name": m.name, **asdict(m.encoding)} for m in models
    ]
    tables["model_trees"] = [
        {
            "tree_id": tree_id,
            "model_name": model.name,
            "nodes": [n._asdict() for n in nodes],
        }
        for model in models
        for tree_id, nodes in model.trees
    ]
    for name in SCHEMAS:
        write_table(table_path(str(folder), name), name, tables.get(name, []))
    return str(folder)


def write_lines(path: Path, lines: Iterable[str], line_end: str = "\n") -> str:
    """Write lines to a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path)


def read_output_lines(folder: Path | str) -> list[str]:
    """Read all lines from the text part files in a Spark output directory."""
    part_files = sorted(Path(folder).glob("part-*"))
    return [
        line for path in part_files for line in path.read_text("utf-8").split("\n")[:-1]
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )
