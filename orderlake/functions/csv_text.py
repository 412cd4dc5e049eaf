"""CSV parsing expressions. Quotes are escaped by doubling, and backslashes are literal.

Spark's CSV functions pad or truncate every record to fit the schema. These expressions preserve
the original fields, which the checks for ragged records and schema drift depend on.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, TimestampType

from orderlake.functions.dates import parse_utc
from orderlake.functions.text import empty_to_null

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AND_COMMA = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,'
_ENDS_IN_OPEN_FIELD = rf'(?:{_FIELD_AND_COMMA})*+"{_QUOTED_TEXT}\z'


def opens_quote(line: Column) -> Column:
    """Check whether a line that starts a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(rf"\A{_ENDS_IN_OPEN_FIELD}")


def keeps_quote_open(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field also ends inside one."""
    return ~line.contains('"') | line.rlike(
        rf'\A{_QUOTED_TEXT}(?:\z|"[^,]*+,{_ENDS_IN_OPEN_FIELD})'
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, including empty ones."""

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
        return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf'((?:"{_QUOTED_TEXT}")?+[^,]*+),')
    )
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def field_at(fields: Column | str, position: Column | int) -> Column:
    """Return the field at a zero-based position, or null if it is missing or empty."""
    return empty_to_null(get(fields, position))


def normalize_header(header: Column | str) -> Column:
    """Trim and lowercase the header's column names, removing any byte-order mark."""
    return transform(header, lambda name: lower(trim(replace(name, lit("\ufeff")))))


def first_position(names: Column, name: Column) -> Column:
    """Return the zero-based position of a name's first occurrence, or null if not found."""
    position = array_position(names, name).cast("int")
    return when(position > 0, position - 1)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as the declared type, returning null if parsing fails."""
    return (
        parse_utc(text)
        if isinstance(data_type, TimestampType)
        else text.try_cast(data_type)
    )
