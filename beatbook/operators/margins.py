"""Single-pass aggregation over multiple dimensions using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, grouping, when


def aggregate_by_dimension(
    df: DataFrame,
    dimensions: Sequence[str] | Mapping[str, str],
    aggregates: Sequence[Column],
    by: Sequence[str] = (),
    with_total: bool = False,
) -> DataFrame:
    """Aggregate to one row per ``by`` group, dimension and dimension value, including null.

    ``dimensions`` is a list of columns or a mapping from aliases to columns. The result has the dimension's
    name in ``dimension``, its value as a string in ``value``, and the typed value in the original column.
    ``with_total`` adds a total row for each group, with a null ``dimension``.
    """
    columns = (
        dimensions
        if isinstance(dimensions, Mapping)
        else {column: column for column in dimensions}
    )
    grouping_sets = [[*by, column] for column in columns.values()] + (
        [[*by]] if with_total else []
    )
    dimension = coalesce(
        *[when(grouping(column) == 0, name) for name, column in columns.items()]
    )
    grouped = df.groupingSets(grouping_sets, *by, *columns.values()).agg(
        dimension.alias("dimension"), *aggregates
    )
    return grouped.withColumn(
        "value", coalesce(*[col(column).cast("string") for column in columns.values()])
    )
