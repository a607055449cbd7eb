"""Prepare incidents for training: derive features, filter incomplete rows and aggregate into weighted cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from beatbook.functions.dates import parse_hour
from beatbook.operators.columns import (
    all_not_null,
    ensure_columns,
    filter_not_null,
    with_non_null_column,
)

# Maps each feature's display name to its column.
FEATURES = {
    "primary_type": "primary_type",
    "hour": "hour",
    "domestic": "domestic_str",
    "district": "district",
}
FEATURE_COLUMNS = tuple(FEATURES.values())
# The incident columns that the features are derived from.
SOURCE_COLUMNS = ("primary_type", "date_text", "domestic", "district")


def with_features(incidents: DataFrame) -> DataFrame:
    """Add ``hour`` and ``domestic_str`` if not already present."""
    derived_cols = {
        "hour": parse_hour(col("date_text")),
        "domestic_str": col("domestic").cast("string"),
    }
    return ensure_columns(incidents, derived_cols)


def with_model_columns(incidents: DataFrame) -> DataFrame:
    """Add ``hour``, the 0/1 ``label`` and ``domestic_str`` if not already present."""
    df = ensure_columns(with_features(incidents), {"label": col("arrest").cast("int")})
    return df.select(
        *dict.fromkeys([*incidents.columns, "hour", "label", "domestic_str"])
    )


def is_complete() -> Column:
    """Return a predicate that all features and the label are non-null. Requires the model columns."""
    return all_not_null(*FEATURE_COLUMNS, "label")


def filter_complete_rows(incidents: DataFrame) -> DataFrame:
    """Add the model columns and drop incidents with a null feature or label."""
    df = filter_not_null(
        with_model_columns(incidents),
        "primary_type",
        "district",
        "domestic_str",
        "label",
    )
    return with_non_null_column(df, "hour", col("hour"))


def aggregate_feature_cells(df: DataFrame, *group_cols: str) -> DataFrame:
    """Group complete rows by ``group_cols``, features and label into cells, with the row count as ``weight``."""
    return df.groupBy(*group_cols, *FEATURE_COLUMNS, "label").agg(
        count("*").alias("weight")
    )


def part(cells: DataFrame, condition: Column) -> DataFrame:
    """Filter cells by ``condition`` and re-aggregate by features and label, dropping other grouping columns."""
    return (
        cells.filter(condition)
        .groupBy(*FEATURE_COLUMNS, "label")
        .agg(F.sum("weight").alias("weight"))
    )


def in_split(split_name: str | int) -> Column:
    """Return a predicate matching the rows or cells in the given split."""
    return col("split_name") == split_name
