"""Counts, rates, confidence intervals and entropy. A rate is null when its denominator is zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    log2,
    sqrt,
    try_divide,
    when,
)


def sum_or_zero(column: Column | str) -> Column:
    """Aggregate function: sum the column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def row_count(weight_col: str | None = None) -> Column:
    """Aggregate function: count rows, weighted by ``weight_col`` if given."""
    return sum_or_zero(weight_col) if weight_col else count("*")


def count_where(condition: Column, weight_col: str | None = None) -> Column:
    """Aggregate function: return the :func:`row_count` of rows matching ``condition``."""
    return (
        sum_or_zero(when(condition, col(weight_col)))
        if weight_col
        else count_if(condition)
    )


def true_fraction(flag: Column | str) -> Column:
    """Aggregate function: return the fraction of non-null values that are true."""
    return try_divide(count_if(flag), count(flag))


def wilson_interval(
    rate: Column, n_trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the Wilson score interval. Both are null if there are no trials."""
    z_sq_over_n = try_divide(lit(z * z), n_trials)
    centre = (rate + z_sq_over_n / 2) / (1 + z_sq_over_n)
    half_width = sqrt(
        z_sq_over_n * rate * (1 - rate) + z_sq_over_n * z_sq_over_n / 4
    ) / (1 + z_sq_over_n)
    return when(rate == 0, 0.0).otherwise(centre - half_width), when(
        rate == 1, 1.0
    ).otherwise(centre + half_width)


def entropy_bits(n_true: Column, n_total: Column) -> Column:
    """Return the binary entropy in bits. An outcome with a zero count contributes 0."""
    true_term, false_term = (
        when(n > 0, n / n_total * log2(n_total / n)).otherwise(0.0)
        for n in (n_true, n_total - n_true)
    )
    return true_term + false_term
