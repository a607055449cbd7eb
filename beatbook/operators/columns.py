"""Helpers for adding computed columns and filtering out nulls."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode


def ensure_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add any ``columns`` missing from ``df``, leaving existing columns unchanged."""
    return df.select(
        "*",
        *[expr.alias(name) for name, expr in columns.items() if name not in df.columns]
    )


def all_not_null(*names: str) -> Column:
    """Return a predicate that is true when all of the named columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in names))


def filter_not_null(df: DataFrame, *names: str) -> DataFrame:
    """Keep rows where all named columns are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return df.filter(all_not_null(*names))


def with_non_null_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is expensive to compute and drop the rows where it is null.

    Wrapping the expression in a generator stops the optimizer from evaluating it again for the filter.
    """
    return filter_not_null(df.withColumn(name, explode(array(expr))), name)
