"""Strict parsing of top-level members from possibly malformed JSON strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_member(text: Column, name: str, data_type: str) -> Column:
    # The parser stops after the first value. Wrapping the input in an array makes trailing content an error.
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(
        is_single_value,
        F.from_json(text, f"`{name}` {data_type}", _STRICT_JSON_OPTIONS)[name],
    )


def has_member(text: Column, name: str) -> Column:
    """Check whether the text is a JSON object with the given member, even if its value is null."""
    return F.coalesce(F.array_contains(F.json_object_keys(text), name), F.lit(False))


def get_integer_member(text: Column, name: str) -> Column:
    """Return the member's value if it is a JSON integer, otherwise null."""
    return _parse_member(text, name, "bigint")


def get_number_member(text: Column, name: str) -> Column:
    """Return the member's value if it is a JSON number, otherwise null."""
    return _parse_member(text, name, "double")
