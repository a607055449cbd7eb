"""Format numbers as human-readable strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    format_number,
    lit,
    repeat,
    rint,
    try_divide,
)


def format_fraction(numerator: Column, denominator: Column) -> Column:
    """Format a fraction like ``1,200 / 4,000 = 30.00%``, or return null if ``denominator`` is 0.

    The percentage uses decimal arithmetic so that half-even rounding is exact.
    """
    percent = try_divide(
        numerator.cast("decimal(19,0)") * 100, denominator.cast("decimal(19,0)")
    )
    parts = (
        format_number(numerator, 0),
        " / ",
        format_number(denominator, 0),
        " = ",
        bround(percent, 2),
        "%",
    )
    return concat(*[lit(part).cast("string") for part in parts])


def format_text_bar(fraction: Column, width: int = 50) -> Column:
    """Render a bar of ``+`` characters of length ``fraction * width``, rounded half to even."""
    return repeat(lit("+"), rint(fraction * width).cast("int"))
