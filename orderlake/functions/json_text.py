"""Strictly typed parsing of JSON objects: `"7"` is not a number and `7` is not a string."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)


def parse_as_json_array(text: Column) -> Column:
    """Parse the text as the first element of an array, for `extract_json_object` to validate.

    Spark's parser ignores trailing content after the first value. To detect it, the text's hash
    is appended as a sentinel, which is the second element only if the text is exactly one value.
    """
    # The parser rejects numbers over 1,000 digits. They are never extracted, so truncating is safe.
    truncated = regexp_replace(text, r'("(?:[^"\\]++|\\.)*+"?)|(\d{100})\d++', "$1$2")
    sanitized = when(octet_length(text) > 1000, truncated).otherwise(text)
    return try_parse_json(
        concat(lit("["), sanitized, lit(","), xxhash64(text).cast("string"), lit("]"))
    )


def extract_json_object(text: Column, parsed_array: Column) -> Column:
    """Return the `parse_as_json_array` result if the text is one well-formed object, else null."""
    is_single_value = try_variant_get(parsed_array, "$[1]", "bigint") == xxhash64(text)
    return when(is_single_value & text.rlike(r"\A\s*\{"), parsed_array)


def get_string_field(json: Column | str, name: str) -> Column:
    """Return a field of an `extract_json_object` result if it is a JSON string, else null."""
    return _get_typed_field(json, name, json_type="STRING", sql_type="string")


def get_int_field(json: Column | str, name: str) -> Column:
    """Return a field of an `extract_json_object` result if it is a 32-bit integer, else null."""
    return _get_typed_field(json, name, json_type="BIGINT", sql_type="int")


def _get_typed_field(
    json: Column | str, name: str, json_type: str, sql_type: str
) -> Column:
    path = f"$[0].{name}"
    actual_type = schema_of_variant(variant_get(json, path, "variant"))
    return when(actual_type == json_type, try_variant_get(json, path, sql_type))
