"""Strict validation of CSV export lines (column ``line_text``), to surface errors that permissive parsing hides."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from beatbook.functions.csv_text import (
    WELL_QUOTED_FIELD_PATTERN,
    strict_cast,
    is_data_line,
    is_decimal,
    is_well_quoted,
    parse_csv_fields,
)
from beatbook.functions.dates import DATE_PATTERN, is_valid_date_text
from beatbook.functions.rates import count_where
from beatbook.session import create_small_dataframe
from beatbook.sources.schemas import EXPORT_HEADER, INCIDENT_TYPES, to_ddl

_RAW_CELL_SCHEMA = to_ddl(dict.fromkeys(EXPORT_HEADER, "string"))
_TYPED_COLUMNS = {
    column_name: data_type
    for column_name, data_type in zip(
        EXPORT_HEADER, INCIDENT_TYPES.values(), strict=True
    )
    if data_type in ("bigint", "int", "boolean")
}
_DATE_COLUMNS = ("Date", "Updated On")
# Common value formats, with digit counts limited to rule out overflow.
_FAST_PATH_PATTERNS = {
    "bigint": "-?[0-9]{1,18}",
    "int": "-?[0-9]{1,9}",
    "boolean": "true|false",
}


def _passes_fast_validation(line: Column) -> Column:
    """Accept most valid lines with a single regex, so that only the rest are parsed and validated field by field."""
    field_patterns = dict.fromkeys(EXPORT_HEADER, WELL_QUOTED_FIELD_PATTERN)
    field_patterns |= {
        name: f"(?:{_FAST_PATH_PATTERNS[data_type]})?"
        for name, data_type in _TYPED_COLUMNS.items()
    }
    field_patterns |= dict.fromkeys(_DATE_COLUMNS, f"(?:{DATE_PATTERN})?")
    return line.rlike(rf"\A{','.join(field_patterns.values())}\z")


def _error_when(
    condition: Column, reason: str, column_name: str | None = None
) -> Column:
    return when(
        condition,
        struct(
            lit(reason).alias("reason"),
            lit(column_name).cast("string").alias("bad_column"),
        ),
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with their first failure ``reason`` and, for invalid fields, the leftmost ``bad_column``.

    Reasons in order of precedence: ``quoting``, ``cell_count``, ``bad_value`` (integer or boolean), ``bad_date``.
    Blank lines, headers and empty fields are not errors.
    """
    line, fields = col("line_text"), col("_cells")
    structure_error = coalesce(
        _error_when(~is_well_quoted(line), "quoting"),
        _error_when(lit(True), "cell_count"),
    )
    value_errors = [
        _error_when(
            (fields[name] != "") & strict_cast(fields[name], data_type).isNull(),
            "bad_value",
            name,
        )
        for name, data_type in _TYPED_COLUMNS.items()
    ]
    date_errors = [
        _error_when(
            (fields[name] != "") & ~is_valid_date_text(fields[name]), "bad_date", name
        )
        for name in _DATE_COLUMNS
    ]
    first_error = when(fields.isNull(), structure_error).otherwise(
        coalesce(*value_errors, *date_errors)
    )
    return (
        lines.filter(
            ~_passes_fast_validation(line) & is_data_line(line, EXPORT_HEADER[0])
        )
        .withColumn(
            "_cells",
            when(
                is_well_quoted(line, len(EXPORT_HEADER)),
                parse_csv_fields(line, _RAW_CELL_SCHEMA),
            ),
        )
        .select(*lines.columns, inline(array(first_error)))
        .filter(col("reason").isNotNull())
    )


def _infer_cell_type(field: Column) -> Column:
    """Return the narrowest type that can represent a field's value, or ``empty``."""
    # A range check is far cheaper than a failed cast.
    fits_int = strict_cast(field, "bigint").between(-(2**31), 2**31 - 1)
    return (
        when(strict_cast(field, "string").isNull(), "empty")
        .when(
            is_decimal(field),
            when(fits_int, "int").when(~fits_int, "bigint").otherwise("double"),
        )
        .when(strict_cast(field, "boolean").isNotNull(), "boolean")
        .otherwise("string")
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type of each export column, and report its value counts by type.

    Every field of every well-formed record is counted, so even a single mistyped value is detected.
    """
    line = col("line_text")
    records = lines.filter(
        is_well_quoted(line, len(EXPORT_HEADER)) & is_data_line(line, EXPORT_HEADER[0])
    )
    parsed_df = records.select(inline(array(parse_csv_fields(line, _RAW_CELL_SCHEMA))))
    fields = parsed_df.select(posexplode(array(*EXPORT_HEADER)).alias("place", "cell"))
    type_names = ("empty", "boolean", "int", "bigint", "double", "string")
    type_counts = fields.groupBy(
        "place", _infer_cell_type(col("cell")).alias("kind")
    ).count()
    pivoted_counts = type_counts.groupBy("place").agg(
        *[count_where(col("kind") == name, "count").alias(name) for name in type_names]
    )

    header = create_small_dataframe(
        lines.sparkSession,
        list(enumerate(EXPORT_HEADER)),
        "place int, column_name string",
    )
    n_empty, n_boolean, n_int, n_bigint, n_double, n_text = map(col, type_names)
    inferred_type = (
        when(
            (n_text > 0) | ((n_boolean > 0) == (n_int + n_bigint + n_double > 0)),
            "string",
        )
        .when(n_boolean > 0, "boolean")
        .when(n_double > 0, "double")
        .when(n_bigint > 0, "bigint")
        .otherwise("int")
    )
    # Safe to broadcast: the counts have one row per column.
    column_stats = header.join(broadcast(pivoted_counts), "place", "left").fillna(0)
    return column_stats.select(
        (col("place") + 1).alias("column_no"),
        "column_name",
        inferred_type.alias("inferred_type"),
        n_empty.alias("n_empty"),
        n_boolean.alias("n_boolean"),
        (n_int + n_bigint).alias("n_integer"),
        n_double.alias("n_decimal"),
        n_text.alias("n_text"),
    )
