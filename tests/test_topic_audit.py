"""Tests for data quality reports on producer messages. The malformed payloads are synthetic."""

import json
import math
import random
from collections import Counter

from tests.builders import frame, message, payload, make_transaction
from txnscore.operators.topic_audit import count_field_errors, unknown_keys
from txnscore.plans.intake.loading import decode_messages
from txnscore.plans.quality.topic_audit import (
    message_field_faults,
    unknown_message_keys,
)
from txnscore.schema import FIELD_COLUMNS, FIELDS

ERROR_TYPES = ("unreadable", "absent", "mistyped", "nan")


def test_injected_errors_are_counted_by_day_field_and_error_type(spark):
    rng = random.Random(1)
    expected_counts = Counter()
    messages = []
    for msg_id in range(400):
        day, field, error_type = msg_id % 2, rng.choice(FIELDS), rng.choice(ERROR_TYPES)
        record = json.loads(payload(make_transaction()))
        if error_type == "unreadable":
            invalid_payload = rng.choice(
                [None, "", "[1]", '{"step": 1', '{"other": 1}', b"\xff\x00"]
            )
            messages.append(message(msg_id, invalid_payload, day * 1440))
            expected_counts.update(
                (day, column, error_type) for column in FIELD_COLUMNS
            )
            continue
        if error_type == "nan" and field.sql_type == "double":
            record[field.wire_name] = rng.choice([math.nan, "NaN"])
        elif error_type == "mistyped" and field.sql_type != "string":
            record[field.wire_name] = rng.choice(["7", True, [1], {"value": 1}])
        else:
            error_type = "absent"
            del record[field.wire_name]
            record |= rng.choice([{}, {field.wire_name: None}])
        messages.append(message(msg_id, json.dumps(record), day * 1440))
        expected_counts[day, field.column, error_type] += 1
    messages += [message(400 + day, make_transaction(), day * 1440) for day in (0, 1)]

    rows = count_field_errors(frame(spark, "raw_transactions", messages)).collect()

    assert [row.message_count for row in rows] == [201] * 20
    actual_counts = {
        (row.log_date.day - 1, row.field_name, error_type): row[f"{error_type}_count"]
        for row in rows
        for error_type in ERROR_TYPES
    }
    assert Counter(actual_counts) == expected_counts


def test_field_error_counts_match_decoded_null_counts(spark, medium_dir):
    error_counts = Counter()
    for row in message_field_faults(spark, medium_dir).collect():
        error_counts[row.field_name] += (
            row.unreadable_count + row.absent_count + row.mistyped_count
        )
    decoded_table = decode_messages(spark, medium_dir).toArrow()
    assert error_counts == {
        name: decoded_table[name].null_count for name in FIELD_COLUMNS
    }


def test_unknown_keys_are_counted_once_per_message_at_top_level_only(spark):
    payloads = [
        payload(make_transaction()),
        '{"Type": "DEBIT", "memo": {"inner": 1}, "memo": null, "amount": NaN}',
        "{'oldbalanceOrig': 1, 'memo': 2}",
        '{"cut off": 1',
        '[{"in a list": 1}]',
        None,
    ]
    messages = [
        message(msg_id, text, minutes=msg_id) for msg_id, text in enumerate(payloads)
    ]
    rows = unknown_keys(frame(spark, "raw_transactions", messages)).collect()
    assert {
        row.message_key: (
            row.message_count,
            (row.last_at - row.first_at).seconds,
            row.resembles,
        )
        for row in rows
    } == {
        "Type": (1, 0, "type"),
        "memo": (2, 60, None),
        "oldbalanceOrig": (1, 0, "oldbalanceOrg"),
    }


def test_empty_topic_produces_empty_reports(spark, empty_dir):
    assert message_field_faults(spark, empty_dir).isEmpty()
    assert unknown_message_keys(spark, empty_dir).isEmpty()
