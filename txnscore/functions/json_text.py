"""JSON serialization, parsing and strict validation as Spark column expressions."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    from_json,
    inline_outer,
    is_valid_utf8,
    json_object_keys,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)

from txnscore.schema import Field

# RFC 8259 tokens, plus the unquoted NaN and Infinity that many JSON writers emit.
# All quantifiers are possessive, so matching is linear and long lines cannot overflow the stack.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"(?>-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|NaN|-?Infinity)"
_SCALAR = rf"(?>{_NUMBER}|true|false|null)"
_MEMBER = rf"{_WHITESPACE}{_STRING}{_WHITESPACE}:{_WHITESPACE}(?:{_STRING}|{_SCALAR}){_WHITESPACE}"
_FLAT_OBJECT = rf"\A{_WHITESPACE}\{{{_MEMBER}(?:,{_MEMBER})*+\}}{_WHITESPACE}\z"
_OBJECT_TOKENS = rf"\A{_WHITESPACE}\{{(?:[ \t\r\n{{}}\[\],:]++|{_STRING}|{_SCALAR})*+\z"

# Non-standard syntax that Spark's parser also accepts: single quotes and infinity aliases.
_QUOTED_STRING = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_INFINITY_ALIASES = "+INF", "-INF", "+Infinity"

# Java regexes cannot recurse. Members after a value nested deeper than this are not normalized.
_MAX_NESTING_DEPTH = 32


def to_message(
    fields: Sequence[Field], extra_columns: Sequence[str | Column] = ()
) -> Column:
    """Serialize ``fields`` (by wire name) and ``extra_columns`` to a JSON line, omitting nulls."""
    members = [expr(f"{field.column} AS {field.wire_name}") for field in fields]
    return to_json(struct(*members, *extra_columns), {"ignoreNullFields": "true"})


def from_message(payload: Column, fields: Sequence[Field]) -> Column:
    """Parse an untrusted JSON payload into one column per field. Malformed values become null."""
    return from_trusted_message(
        _normalize_payload(payload.cast("string"), fields), fields
    )


def from_trusted_message(payload: Column, fields: Sequence[Field]) -> Column:
    """Parse a payload that needs no normalization, such as the output of ``to_message``.

    The columns come from a generator rather than a projection. Otherwise the optimizer inlines
    ``from_json`` into every pushed-down filter, parsing each payload once per filtered field.
    """
    schema = ", ".join(f"{field.wire_name} {field.sql_type}" for field in fields)
    parsed = from_json(payload.cast("string"), schema)
    return inline_outer(array(parsed)).alias(*(field.column for field in fields))


def is_json_object(line: Column) -> Column:
    """Check whether the line is exactly one JSON object, ignoring surrounding whitespace.

    Flat objects, by far the most common case, are validated with a single regex. For other lines,
    a second regex rejects the invalid tokens Spark tolerates, then Spark's parser checks nesting.
    """
    is_valid = line.rlike(_FLAT_OBJECT) | (
        line.rlike(_OBJECT_TOKENS) & _is_single_json_value(line)
    )
    return coalesce(is_valid_utf8(line) & is_valid, lit(False))


def _is_single_json_value(line: Column) -> Column:
    """Check whether a line of valid tokens forms a single JSON value.

    Spark ignores trailing content, so the line is wrapped in an object with a sentinel key that
    the parser must reach. String literals are emptied first so they cannot spoof the sentinel.
    """
    skeleton = regexp_replace(regexp_replace(line, _STRING, '""'), _SCALAR, " 0 ")
    keys = json_object_keys(concat(lit('{"line":'), skeleton, lit(',"end":0}')))
    return keys == array(lit("line"), lit("end"))


def _normalize_payload(payload: Column, fields: Sequence[Field]) -> Column:
    """Rewrite the top-level members that Spark would parse incorrectly.

    Spark reformats numbers read as strings, accepts infinity aliases, and keeps an earlier value
    of a duplicate key if the last is malformed. To compensate, quote those numbers, replace the
    aliases with null, and reset each numeric field to null before each occurrence. Flat, well-typed
    objects (in any key order) and payloads with no closing brace are returned unchanged.
    """
    string_keys = _key_pattern(
        [field for field in fields if field.sql_type == "string"]
    )
    numeric_keys = _key_pattern(
        [field for field in fields if field.sql_type != "string"]
    )
    infinity = "|".join(
        [_string_literal_pattern(_INFINITY_ALIASES), *map(re.escape, _INFINITY_ALIASES)]
    )
    normalized = payload
    for member, replacement in (
        (rf"({string_keys})({_NUMBER})", '$2"$3"'),
        (rf"({numeric_keys})(?:{infinity})", "$2null"),
        (rf"({numeric_keys})", "$2null,$2"),
    ):
        normalized = regexp_replace(
            normalized, _top_level_member_pattern(member), f"$1{replacement}"
        )
    is_well_typed = payload.rlike(_canonical_object_pattern(fields)) | payload.rlike(
        _well_typed_object_pattern(fields)
    )
    return when(is_well_typed | ~payload.contains("}"), payload).otherwise(normalized)


def _canonical_object_pattern(fields: Sequence[Field]) -> str:
    """Build the fast-path regex: all fields in order, simple values and no alternation."""
    value_patterns = {"string": r'"\w*"', "double": r"\d+\.\d+"}
    members = (
        f'"{name}": ?{value_patterns.get(sql_type, "[0-9]{1,9}")}'
        for _, name, sql_type in fields
    )
    return rf"\A\{{{', ?'.join(members)}\}}"


def _well_typed_object_pattern(fields: Sequence[Field]) -> str:
    string, number = r'"[^"\\]*+"', r"-?\d[-+.\deE]*+"
    value_patterns = {
        "string": string,
        "double": number,
        "int": r"-?\d{1,9}+",
        "bigint": r"-?\d{1,18}+",
    }
    members = [
        rf'(?:{names})": *+(?:{value_pattern}|null)'
        for sql_type, value_pattern in value_patterns.items()
        if (
            names := "|".join(
                field.wire_name for field in fields if field.sql_type == sql_type
            )
        )
    ]
    known_keys = "|".join(field.wire_name for field in fields)
    members.append(rf'(?!(?:{known_keys})")[^"\\]*+": *+(?:{string}|[-+.\w]++)')
    return rf'\A\{{(?:"(?:{"|".join(members)})(?:, *+|(?=\}})))*+\}}'


def _top_level_member_pattern(member: str) -> str:
    """Build a regex for the next top-level match of ``member``. Group 1 captures the prefix."""
    plain, nested = r"""[^"'\[\]{}]++""", "(?!)"
    for _ in range(_MAX_NESTING_DEPTH):
        nested = rf"[\[{{](?:{plain}|{_QUOTED_STRING}|{nested})*+[\]}}]"
    non_capturing = re.sub(r"\((?!\?)", "(?:", member)
    skipped = rf"(?:(?!{non_capturing})(?:{plain}|{_QUOTED_STRING}|{nested}))*+"
    return rf"((?:\A{_WHITESPACE}\{{|\G(?!\A)){skipped}){member}"


def _key_pattern(fields: Sequence[Field]) -> str:
    return rf"(?:{_string_literal_pattern([field.wire_name for field in fields])}){_WHITESPACE}:{_WHITESPACE}"


def _string_literal_pattern(literals: Sequence[str]) -> str:
    """Build a regex for any of ``literals``, single- or double-quoted, allowing Unicode escapes."""
    alternatives = "|".join(
        "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in literal)
        for literal in literals
    )
    return rf""""(?:{alternatives})"|'(?:{alternatives})'"""
