"""Parse and validate CSV lines and fields. Quotes are escaped by doubling, and backslashes are literal."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_csv,
    lit,
    regexp_count,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructType

from beatbook.functions.dates import parse_timestamp

# Possessive quantifiers prevent regex stack overflows on long fields.
WELL_QUOTED_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'
_ANY_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+)?+[^,]*+'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_data_line(line: Column, first_column_name: str) -> Column:
    """Return false for empty or space-only lines, and for headers (first field equals ``first_column_name``)."""
    escaped_name = re.escape(first_column_name)
    return ~line.rlike(
        rf'\A(?: *+\z|(?:{escaped_name}|"{escaped_name}")(?:,|\z)|"{escaped_name}\z)'
    )


def is_well_quoted(line: Column, n_fields: int | None = None) -> Column:
    """Return whether every field is fully quoted or has no quotes. Also check the field count if ``n_fields`` is set."""
    quantifier = "*+" if n_fields is None else f"{{{n_fields - 1}}}"
    return line.rlike(
        rf"\A{WELL_QUOTED_FIELD_PATTERN}(?:,{WELL_QUOTED_FIELD_PATTERN}){quantifier}\z"
    )


def parse_csv_fields(line: Column, schema: str) -> Column:
    """Parse the leading fields into a struct of strings. An unclosed quoted field extends to the end of the line."""
    # Drop fields beyond the schema first, because Spark's parser fails on lines with too many fields.
    line = regexp_extract(
        line,
        rf"\A{_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN}){{0,{len(StructType.fromDDL(schema)) - 1}}}",
        0,
    )
    # Close an unbalanced quote at the end of the line, which Spark's parser would otherwise treat as a literal.
    has_unclosed_quote = line.endswith('"') & (regexp_count(line, lit('"')) % 2 == 1)
    return from_csv(
        when(has_unclosed_quote, concat(line, lit('"'))).otherwise(line),
        schema,
        {"escape": '"'},
    )


def is_decimal(field: Column) -> Column:
    """Return whether the field is a number in decimal or scientific notation."""
    return field.rlike(_DECIMAL_PATTERN)


def strict_cast(field: Column, data_type: str) -> Column:
    """Cast the field, returning null if empty or invalid. Unlike ``cast``, this doesn't trim or accept ``Y`` as true."""
    if data_type == "string":
        return when(field != "", field)
    if data_type == "timestamp_ntz":
        return parse_timestamp(field)
    pattern = {
        "int": _INTEGER_PATTERN,
        "bigint": _INTEGER_PATTERN,
        "boolean": r"\A(?i:true|false)\z",
    }[data_type]
    return when(field.rlike(pattern), field.try_cast(data_type))
