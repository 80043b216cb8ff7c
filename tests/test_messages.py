"""Tests for JSON decoding, encoding and validation. The malformed payloads are synthetic."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests import awkward_data
from tests.builders import (
    AMOUNT_MODEL,
    frame,
    history,
    message,
    get_physical_plan,
    make_transaction,
)
from txnscore.frames import create_small_df
from txnscore.functions.json_text import is_json_object
from txnscore.model.scoring import score
from txnscore.operators.messages import (
    decode_transactions,
    encode_results,
    encode_transactions,
)
from txnscore.plans.inputs import live_traffic
from txnscore.schema import FIELD_COLUMNS, FIELDS

# Maps each payload to its expected non-null fields after decoding.
DECODING_CASES = {
    '{"amount": 2, "step": 1, "type": " é\\n"}': {
        "step": 1,
        "txn_type": " é\n",
        "amount": 2.0,
    },
    '{"step": 1.5, "amount": "2.5", "type": 7}': {"txn_type": "7"},
    '{"step": 2147483648, "isFlaggedFraud": false, "amount": 1e2}': {"amount": 100.0},
    '{"step": {"a": [1]}, "amount": [2], "nameOrig": ""}': {"name_orig": ""},
    '{"Step": 1, "memo": {"step": 2}, "amount": "NaN"}': {"amount": math.nan},
    '{"amount": -Infinity}': {"amount": -math.inf},
    "{'step': 1}": {"step": 1},
    '{"step": 1, "step": 2} trailing': {"step": 2},
    f'{{"memo": "{"x" * 100_000}", "step": 3}}': {"step": 3},
    '{"type": 1.50, "nameOrig" : 1e3 }': {"txn_type": "1.50", "name_orig": "1e3"},
    '{"amount":5.0,"amount":"7"}': {},
    '{"step": 1, "step": 2.5, "amount": 1, "memo": [{"a": "]"}], "\\u0061mount": {}}': {},
    "{'amount': 'x', 'amount': 3, 'step': 1, 'step': 9999999999}": {"amount": 3.0},
    '{"amount": "+INF", "oldbalanceOrg": "-INF", "newbalanceOrig": "+Infinity"}': {},
    '{"amount": "Infinity", "type": "+INF"}': {"txn_type": "+INF", "amount": math.inf},
    '{"type": {"step":[1]}, "nameOrig": "\'step\': x"}': {
        "txn_type": '{"step":[1]}',
        "name_orig": "'step': x",
    },
    f'{{"memo": "{"x" * 100_000}", "type": 2.0e0}}': {"txn_type": "2.0e0"},
    '{"step": 1, "type": "cut of': {},
    '{"step": 1.5, "amount": "+INF", "type": 1.50, "nameOrig": "cut of': {},
    '[{"step": 1}]': {},
    "42": {},
    "": {},
    b"\xff\x00\xfe": {},
    None: {},
}

FRAGMENTS = [
    *"{}[],:\"\\ \t\x0b\x00-+.e01'",
    *("NaN", "Infinity", "INF", "true", "null", "//", '"k":'),
]
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=2), children),
    max_leaves=5,
)


@st.composite
def nearly_json(draw) -> str:
    """Generate a serialized JSON object, often with one small mutation."""
    text = json.dumps({"a": draw(JSON_VALUES)}, ensure_ascii=draw(st.booleans()))
    position = draw(st.integers(0, len(text)))
    delete_count = draw(st.integers(0, 1))
    return (
        text[:position]
        + draw(st.sampled_from(["", *FRAGMENTS]))
        + text[position + delete_count :]
    )


def assert_validation_matches_python(spark, lines):
    def parses_as_object(line):
        try:
            return isinstance(json.loads(line), dict)
        except json.JSONDecodeError:
            return False

    lines_df = create_small_df(spark, zip(lines), "line string")
    actual = dict(lines_df.select("line", is_json_object(col("line"))).collect())
    assert actual == {line: parses_as_object(line) for line in lines}


def test_invalid_value_nulls_one_field_and_malformed_payload_nulls_all(spark):
    messages_df = frame(
        spark,
        "raw_transactions",
        [message(*item) for item in enumerate(DECODING_CASES)],
    )
    rows = (
        decode_transactions(messages_df)
        .orderBy("msg_id")
        .select(*FIELD_COLUMNS)
        .collect()
    )
    non_null_fields = [
        {name: row[name] for name in FIELD_COLUMNS if row[name] is not None}
        for row in rows
    ]
    assert list(map(repr, non_null_fields)) == list(map(repr, DECODING_CASES.values()))


def test_encode_decode_round_trip_is_lossless(spark):
    extreme_txns = [
        make_transaction(amount=value)
        for value in (math.inf, 5e-324, 1.7e308, 0.1 + 0.2)
    ]
    special_chars_txn = make_transaction(name_orig='a "quote", a \\ and\na line break')
    history_df = history(
        spark,
        [
            *awkward_data.generate_transactions(300, seed=1),
            *extreme_txns,
            special_chars_txn,
            {},
        ],
    )
    decoded_df = decode_transactions(
        encode_transactions(history_df, alongside=["row_id"])
    )
    expected, actual = (
        df.orderBy("row_id").select(*FIELD_COLUMNS).collect()
        for df in (history_df, decoded_df)
    )
    assert list(map(repr, actual)) == list(map(repr, expected))


def test_encoded_message_has_ordered_wire_names_and_omits_label_and_nulls(spark):
    history_df = history(
        spark, [make_transaction(is_fraud=1), {"amount": math.nan}, {}]
    ).orderBy("row_id")
    complete, partial, empty = (
        row.payload for row in encode_transactions(history_df).collect()
    )
    assert list(json.loads(complete)) == [field.wire_name for field in FIELDS]
    assert (partial, empty) == ('{"amount":"NaN"}', "{}")


def test_encoded_result_has_four_keys_and_omits_null_type(spark):
    history_df = history(
        spark, [make_transaction(amount=250.0), make_transaction(txn_type=None)]
    )
    assert {
        row.payload for row in encode_results(score(history_df, AMOUNT_MODEL)).collect()
    } == {
        '{"type":"PAYMENT","amount":250.0,"fraud_prediction":1.0,"fraud_probability":0.9}',
        '{"amount":40.0,"fraud_prediction":0.0,"fraud_probability":0.1}',
    }


def test_filters_do_not_reparse_payload(spark, small_dir):
    assert get_physical_plan(live_traffic(spark, small_dir)).count("from_json") == 1


def test_validation_handles_known_edge_cases(spark):
    valid_lines = [
        "{}",
        ' \t{"a":1,"a":2}\r',
        '{"a":NaN,"b":[-Infinity]}',
        '{"a":"\\u00e9\\/"}',
    ]
    invalid_lines = ["", "42", "null", "[{}]", "{'a':1}"]
    invalid_lines += ['{"a":1,}', '{"a":01}', '{"a":"\t"}', "\ufeff{}"]
    trailing_token_lines = [
        "{} x",
        "{}{}",
        "{},{}",
        "{}}",
        '{},"end":0}',
        '{"a":[1 2]}',
        '{"a":[truefalse]}',
    ]
    long_lines = ['{"a":"' + "\\n" * 100_000 + '"}', '{"a":[' + "1," * 100_000 + "1]}"]
    assert_validation_matches_python(
        spark, [*valid_lines, *invalid_lines, *trailing_token_lines, *long_lines]
    )


def test_validation_rejects_invalid_utf8(spark):
    lines_df = create_small_df(spark, [(b'{"a":"\xff"}',)], "line binary")
    assert (
        lines_df.select(is_json_object(col("line").cast("string"))).first()[0] is False
    )


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(lines=st.lists(nearly_json(), min_size=30, max_size=60))
def test_validation_matches_strict_parser(spark, lines):
    assert_validation_matches_python(spark, lines)
