"""Top-k and latest-record selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_k(
    df: DataFrame,
    order_by: Sequence[Column | str],
    k: int | None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, overall or per group, numbered from 1 in ``rank_no``.

    Each task keeps only its local top ``k`` before the shuffle, so group size doesn't matter.
    With ``k=None`` all rows are ranked, which is intended for small inputs such as a list of years.
    """
    if k is not None and not by:
        df = df.orderBy(*order_by).limit(k)
    ranked = df.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col("rank_no") <= k) if by and k is not None else ranked


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, treating null as the smallest value.

    Each task keeps only its latest record per key, so hot keys are reduced before the shuffle.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return (
        df.withColumn("_place", row_number().over(latest_first))
        .filter(col("_place") == 1)
        .drop("_place")
    )
