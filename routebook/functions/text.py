"""Column expressions for names, string-typed ids and JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    trim,
    when,
    xxhash64,
)


def concat_with_spaces(*columns: str) -> Column:
    """Concatenate columns with single spaces, returning null if any value is null."""
    return expr(" || ' ' || ".join(columns))


def person_name() -> Column:
    return concat_with_spaces("first_name", "last_name")


def parse_id(column: str) -> Column:
    """Trim and parse a string of digits as a bigint; return null on invalid input or overflow."""
    trimmed = trim(column)
    return when(trimmed.rlike(r"\A[0-9]+\z"), trimmed.try_cast("bigint"))


def find_first_keyword(column: str, keywords: tuple[str, ...]) -> Column:
    """Return the first entry of ``keywords`` that is a case-sensitive substring of the column."""
    return coalesce(
        *(when(col(column).contains(keyword), keyword) for keyword in keywords)
    )


def extract_json_field(column: str, field_name: str) -> Column:
    """Extract a top-level string or integer JSON field as a string; return null otherwise.

    The parser stops after the first value and would accept trailing garbage. To detect this, the
    input is wrapped in an array with a trailing sentinel, and is valid only if the sentinel is
    parsed. The sentinel holds a hash of the input, so the input cannot spoof it. Duplicate keys
    are allowed.
    """
    checksum = xxhash64(column).cast("string")
    wrapped_json = concat(
        lit("["), col(column), lit(',{"_seal":"'), checksum, lit('"}]')
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

    def parse_as(data_type: str) -> Column:
        return from_json(
            wrapped_json,
            f"array<struct<`{field_name}` {data_type}, _seal string>>",
            strict_options,
        )

    # A string schema returns non-string values as raw JSON, so check the type with a variant.
    is_string = schema_of_variant(get(parse_as("variant"), 0)[field_name]) == "STRING"

    def extract_value(elements: Column) -> Column:
        value = get(elements, 0)[field_name]
        is_valid = get(elements, 1)["_seal"] == checksum
        return when(is_valid & (value.rlike(r"\A-?[0-9]+\z") | is_string), value)

    return transform(array(parse_as("string")), extract_value)[0]
