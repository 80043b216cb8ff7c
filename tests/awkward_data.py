"""A small edge-case dataset. All data, including the corrupted text, is synthetic."""

import math
import random
from datetime import timedelta

from tests.builders import (
    to_csv_lines,
    message,
    to_history_rows,
    payload,
    make_random_model,
    make_transaction,
)
from txnscore.schema import LABELLED_FIELDS

HIGH_VOLUME_ACCOUNT = "C777"

_DEPTHS = (0, 1, 3, 5, 5, 5, 7)
MODELS = (
    make_random_model("live", 1, ("TRANSFER", "PAYMENT", "it's"), _DEPTHS),
    make_random_model(
        "candidate", 2, ("CASH_OUT", "TRANSFER", "PAYMENT", "DÉBIT"), _DEPTHS
    ),
    make_random_model("retired", 3, (), _DEPTHS),
)

_EDGE_CASE_VALUES = {
    "step": [None, 0, -1, -25, 2**31 - 1, -(2**31)],
    "txn_type": [None, "", "payment", "CASH_OUT ", "DÉBIT", "\U0001f4b8", "Ａ"],
    "amount": [None, math.nan, 0.0, -0.0, -12.5, 1e12],
    "name_orig": [None, "", "c1", "MC9", "C1,2", "X" * 3000 + "M"],
    "name_dest": [None, "", " C777", "СМ7", "1M"],
    "old_balance_orig": [None, math.nan, -5.0],
    "new_balance_orig": [None, math.nan],
    "old_balance_dest": [None, math.nan],
    "new_balance_dest": [None, math.nan, 3e9],
    "is_flagged_fraud": [None, 1, 7],
    "is_fraud": [None, 2, -1],
}
_VALID_PAYLOAD = payload(make_transaction())
_MALFORMED_PAYLOADS = [
    "",
    "  ",
    "{}",
    "42",
    "null",
    f"[{_VALID_PAYLOAD}]",
    _VALID_PAYLOAD[:-30],
    _VALID_PAYLOAD + " and more",
    _VALID_PAYLOAD + _VALID_PAYLOAD,
    _VALID_PAYLOAD.replace('"', "'"),
    _VALID_PAYLOAD.replace("25", "25.5"),
    _VALID_PAYLOAD.replace("40.0", '"40.0"'),
    _VALID_PAYLOAD.replace("40.0", '"NaN"'),
    _VALID_PAYLOAD.replace("nameDest", "namedest"),
    _VALID_PAYLOAD.replace("{", '{"amount": 900, '),
    _VALID_PAYLOAD.replace("{", '{"memo": {"amount": [1, {"a": "}"}]}, '),
    f" \t{_VALID_PAYLOAD} ",
]


def generate_transactions(count: int, seed: int) -> list[dict]:
    """Generate transactions, about a third with an edge-case value and some exact duplicates."""
    rng = random.Random(seed)

    def random_account() -> str:
        return (
            HIGH_VOLUME_ACCOUNT
            if rng.random() < 1 / 3
            else f"{rng.choice('CCM')}{rng.randrange(90)}"
        )

    def random_balance() -> float:
        return rng.choice([0.0, round(rng.uniform(0, 2500), 2)])

    rows: list[dict] = []
    while len(rows) < count:
        row = make_transaction(
            step=rng.randrange(1, 300),
            txn_type=rng.choice(["PAYMENT", "TRANSFER", "CASH_OUT", "CASH_IN"]),
            amount=rng.choice([250.0, 500.0, round(rng.uniform(1, 1200), 2)]),
            name_orig=random_account(),
            name_dest=random_account(),
            old_balance_orig=random_balance(),
            new_balance_orig=random_balance(),
            old_balance_dest=random_balance(),
            new_balance_dest=random_balance(),
            is_fraud=int(rng.random() < 0.15),
        )
        if rng.random() < 1 / 3:
            column = rng.choice(list(_EDGE_CASE_VALUES))
            row[column] = rng.choice(_EDGE_CASE_VALUES[column])
        rows.append(rng.choice(rows) if rows and rng.random() < 0.1 else row)
    return rows


def messages() -> list[dict]:
    """Generate a week of messages in log order, with tied timestamps and exact one-hour gaps."""
    rng = random.Random(4)
    contents = [
        *generate_transactions(500, seed=5),
        *_MALFORMED_PAYLOADS,
        None,
        b"\xff\xfe\x00\x01",
    ]
    rng.shuffle(contents)
    rows, minutes = [], 0
    for msg_id, content in enumerate(contents):
        minutes += rng.choice([0, 0, 1, 15, 30, 60])
        rows.append(message(msg_id, content, minutes))
    return rows


def labels() -> list[dict]:
    """Generate early, late, immediate, duplicate and orphaned labels in confirmation order."""
    rng, rows = random.Random(13), []
    logged_at_by_id = {row["msg_id"]: row["logged_at"] for row in messages()}
    for msg_id in [*rng.choices(list(logged_at_by_id), k=700), *[3] * 150, 99_999]:
        delay_hours = rng.choice(
            [-30, 0, 1, 1, 6, 24, 720, 900, rng.randrange(100), rng.uniform(0, 99)]
        )
        confirmed_at = logged_at_by_id.get(msg_id, logged_at_by_id[0]) + timedelta(
            hours=delay_hours
        )
        is_fraud = rng.choice([0, 0, 0, 1, 1, None, 2])
        rows.append(
            {"msg_id": msg_id, "is_fraud": is_fraud, "confirmed_at": confirmed_at}
        )
    return sorted(rows + rows[::9], key=lambda row: row["confirmed_at"])


def generate_csv_exports() -> dict[str, list[str]]:
    """Generate CSV lines by file name, with varying column orders and some malformed rows."""
    rng = random.Random(6)
    files = {"header only.csv": to_csv_lines([])}
    for file_index, row_count in enumerate((200, 30, 1)):
        field_order = rng.sample(LABELLED_FIELDS, len(LABELLED_FIELDS))
        files[f"export-{file_index}.csv"] = to_csv_lines(
            generate_transactions(row_count, seed=7 + file_index), field_order
        )
    corrupt_export = files["export-1.csv"]
    corrupt_export += [
        "",
        "   ",
        ",,,",
        "7",
        corrupt_export[1] + ",extra",
        ",".join(["n/a"] * 11),
    ]
    corrupt_export += [
        ",".join([cell] * 11)
        for cell in ("9999999999", '"12"', "1e3", "1d", "nan", "+5")
    ]
    return files


def generate_tables() -> dict[str, list[dict]]:
    """Generate rows for the transaction and label tables, keyed by table name."""
    lines = [
        *map(payload, generate_transactions(80, seed=11)),
        *_MALFORMED_PAYLOADS,
        _VALID_PAYLOAD.replace("}", ",}"),
    ]
    stored_rows = [
        {"file_name": f"cases-{i % 3}", "line_text": line}
        for i, line in enumerate(lines)
    ]
    return {
        "txn_history": to_history_rows(generate_transactions(600, seed=12)),
        "raw_transactions": messages(),
        "message_labels": labels(),
        "history_csv": [
            {"file_name": name, "line_no": line_no, "line_text": line}
            for name, file_lines in generate_csv_exports().items()
            for line_no, line in enumerate(file_lines, start=1)
        ],
        "stored_lines": [
            *stored_rows,
            *stored_rows[::7],
            {"file_name": "blank", "line_text": ""},
        ],
    }
