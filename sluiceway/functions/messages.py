"""Encode and decode Kafka message text, headers and JSON payloads."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Maximum nesting depth, and maximum digits per number, that Spark's JSON parser accepts.
_PARSER_LIMIT = 1000

# Matches a JSON string, any other JSON scalar, or a single non-whitespace character.
_JSON_TOKEN = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
    r"|[^ \t\r\n]"
)
# The JSON grammar as a pushdown automaton. The top stack symbol is what the parser expects next,
# and each token replaces it. Token types: "s" is a string and "v" is any other scalar.
# Stack symbols: D is the document start and E its end. In an object, O is the start, K a key, C a
# colon, V a value and M the end of a member. In an array, A is the start, I an item and L the end
# of an item.
_JSON_GRAMMAR = {
    "D": {"{": "OE"},
    "O": {"s": "C", "}": ""},
    "K": {"s": "C"},
    "C": {":": "V"},
    "V": {"s": "M", "v": "M", "{": "OM", "[": "AM"},
    "M": {",": "K", "}": ""},
    "A": {"s": "L", "v": "L", "{": "OL", "[": "AL", "]": ""},
    "I": {"s": "L", "v": "L", "{": "OL", "[": "AL"},
    "L": {",": "I", "]": ""},
}


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(raw_bytes.cast("string"))


def encode_utf8(value: Column) -> Column:
    """Encode a value's string form as UTF-8. Numbers are written in decimal; null stays null."""
    return value.cast("string").cast("binary")


def get_header_text(headers: Column, name: str) -> Column:
    """Return the decoded value of the last header whose key exactly matches ``name``.

    Returns null if the header is missing, or its value is null or invalid UTF-8.
    """
    matching_headers = F.filter(headers, lambda header: header["key"] == name)
    return decode_utf8(F.try_element_at(matching_headers, F.lit(-1))["value"])


def build_kafka_headers(values: Mapping[str, Column]) -> Column:
    """Build a headers array in the schema that Spark's Kafka sink expects."""
    return F.array(
        *(
            F.struct(F.lit(name).alias("key"), encode_utf8(value).alias("value"))
            for name, value in values.items()
        )
    )


def parse_json_integer(payload: Column, field: str) -> Column:
    """Parse an optional 64-bit integer field of a JSON object into ``struct(value, is_malformed)``.

    A null payload or a missing or null field is valid and yields a null value. Anything other than
    exactly one JSON object is malformed, as is a field that is quoted, fractional or out of range.
    """
    # Fast path: most payloads hold only this field with a plain integer and need no JSON parser.
    fast_path_pattern = (
        r"\A\{" + re.escape(json.dumps(field)) + r":([1-9][0-9]{0,17})\}\z"
    )
    digits = F.regexp_extract(payload.cast("string"), fast_path_pattern, 1)
    return (
        F.when(
            payload.isNull(),
            _build_parse_result(F.lit(None), is_malformed=F.lit(False)),
        )
        .when(digits != "", _build_parse_result(digits, is_malformed=F.lit(False)))
        .otherwise(_parse_strictly(payload, field))
    )


def _build_parse_result(value: Column, is_malformed: Column) -> Column:
    return F.struct(
        value.cast("long").alias("value"), is_malformed.alias("is_malformed")
    )


def _parse_strictly(payload: Column, field: str) -> Column:
    """Parse the field with ``from_json``, rejecting trailing content.

    On its own, ``from_json`` accepts ``{} garbage``. The payload is therefore wrapped in an array
    whose second element holds the payload's checksum. Finding the checksum at that index after
    parsing proves that the payload was exactly one complete value.
    """
    text = decode_utf8(payload)
    checksum = F.xxhash64(payload)
    wrapped_json = F.concat(
        F.lit("["), text, F.format_string(',{"_checksum":%d}]', checksum)
    )
    element_schema = StructType([StructField(field, VariantType())]).add(
        "_checksum", "long"
    )

    def extract_field(parsed: Column) -> Column:
        body = F.get(parsed, 0)
        is_single_object = (
            (F.size(parsed) == 2)
            & body.isNotNull()
            & (F.get(parsed, 1)["_checksum"] == checksum)
        )
        # Spark also returns null when conversion fails, so confirm that the key is really missing.
        key_count = F.size(F.filter(F.json_object_keys(text), lambda key: key == field))
        value_type = F.schema_of_variant(body[field])
        expected_key_count = F.when(value_type.isNull(), 0).when(
            value_type.isin("BIGINT", "VOID"), 1
        )
        valid_result = _build_parse_result(
            F.when(value_type == "BIGINT", body[field]), is_malformed=F.lit(False)
        )
        # Spark may pick the wrong value for a duplicate key, and it rejects some long payloads.
        needs_fallback = is_single_object | (F.length(text) >= _PARSER_LIMIT)
        return (
            F.when(is_single_object & (key_count == expected_key_count), valid_result)
            .when(needs_fallback, _parse_by_tokens(text, field))
            .otherwise(_build_parse_result(F.lit(None), is_malformed=F.lit(True)))
        )

    # Binding the parsed array to a lambda argument makes Spark parse each payload only once.
    parsed_once = F.array(
        F.from_json(wrapped_json, ArrayType(element_schema), _STRICT_JSON_OPTIONS)
    )
    return F.get(F.transform(parsed_once, extract_field), 0)


def _parse_by_tokens(text: Column, field: str) -> Column:
    """Parse the field token by token. This fallback is slow but has no depth or length limit."""
    transitions = {
        symbol + token_type: replacement
        for symbol, rules in _JSON_GRAMMAR.items()
        for token_type, replacement in rules.items()
    }
    transition_map = F.from_json(F.lit(json.dumps(transitions)), "MAP<STRING, STRING>")

    def build_state(stack: Column, key: Column, value: Column) -> Column:
        return F.struct(stack.alias("stack"), key.alias("key"), value.alias("value"))

    def consume_token(state: Column, token: Column) -> Column:
        stack = state["stack"]
        key = state["key"]
        value = state["value"]
        token_type = (
            F.when(token.rlike(r'(?s)\A".'), "s")
            .when(token.rlike(r"\A(?:[0-9]|..)"), "v")
            .when(token.rlike(r"[\[\]{}:,]"), token)
        )
        decoded_key = F.get_json_object(F.concat(F.lit("["), token, F.lit("]")), "$[0]")
        new_top = F.try_element_at(
            transition_map, F.concat(stack.substr(1, 1), token_type)
        )
        return build_state(
            F.concat(new_top, F.substr(stack, F.lit(2))),
            F.when(stack.isin("OE", "KE"), decoded_key).otherwise(key),
            F.when((stack == "VE") & (key == field), token).otherwise(value),
        )

    def finalize(state: Column) -> Column:
        is_object = state["stack"].eqNullSafe("E")
        value = state["value"]
        number = F.when(
            is_object & value.rlike(r"\A-?[0-9]+\z"), value.try_cast("long")
        )
        return _build_parse_result(
            number, is_malformed=~is_object | (value != "null") & number.isNull()
        )

    tokens = F.regexp_extract_all(text, F.lit(_JSON_TOKEN), 0)
    return F.aggregate(
        tokens,
        build_state(F.lit("D"), F.lit(""), F.lit("null")),
        consume_token,
        finalize,
    )
