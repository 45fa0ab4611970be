"""Strict RFC 4180 parsing of single CSV records.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Delivered files
each have their own header, and malformed records must be detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, FractionalType, IntegralType

from laurelink.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN

_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'{_OPEN_QUOTED_FIELD_PATTERN}"|[^",\r\n]*+'
_RECORD_PATTERN = rf"^(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"
# While a file is being split into records, a line may still end in the carriage return of a CRLF.
_CLOSED_QUOTED_FIELD_PATTERN = rf'{_OPEN_QUOTED_FIELD_PATTERN}"(?=,|\r?\z)'

_TYPE_PATTERNS = {
    IntegralType: INTEGER_PATTERN,
    FractionalType: DECIMAL_PATTERN,
    BooleanType: r"(?i)^(?:true|false)\z",
}


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def is_well_quoted(record: Column) -> Column:
    """Check whether every quote and line break in a record is inside a properly quoted field."""
    return record.rlike(_RECORD_PATTERN)


def has_stray_quote(record: Column) -> Column:
    """Check whether a quote appears in a field that is not properly quoted."""
    return ~record.rlike(
        rf'^(?>{_CLOSED_QUOTED_FIELD_PATTERN}|[^",]*+)(?:,(?>{_CLOSED_QUOTED_FIELD_PATTERN}|[^",]*+))*+\r?\z'
    )


def has_unescaped_quote(line: Column) -> Column:
    """Check for a quote not escaped by doubling. Only lines with one can open or close a quoted field."""
    return line.contains('"') & F.replace(line, F.lit('""')).contains('"')


def leaves_field_open(line: Column) -> Column:
    """Check whether a record's first line ends inside an unterminated quoted field."""
    return line.rlike(
        rf"^(?:(?!{_OPEN_QUOTED_FIELD_PATTERN}\z)(?>{_CLOSED_QUOTED_FIELD_PATTERN}|[^,]*+),)*+{_OPEN_QUOTED_FIELD_PATTERN}\z"
    )


def closes_field(line: Column) -> Column:
    """Check whether a continuation line closes the open quoted field right before a comma or the end of the line."""
    return F.concat(F.lit('"'), line).rlike(f"^{_CLOSED_QUOTED_FIELD_PATTERN}")


def split_record(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields; return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    return F.when(is_plain, F.split(record, ",")).when(
        is_well_quoted(record), F.transform(raw_fields, _unquote)
    )


def cast_field(field: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``; return null if it is empty or not a plain literal of that type."""
    for type_class, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return F.when(
                field.rlike(pattern), field.try_cast(data_type.simpleString())
            )
    return F.when(field != "", field)
