"""Time-based incident analytics. Rows with a null or unparseable ``date_text`` are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    hour,
    lag,
    try_divide,
    unix_date,
    weekday,
    when,
)

from beatbook.analytics.overview import arrest_rate, outcome_count_aggs, tally
from beatbook.functions.dates import parse_date, parse_timestamp
from beatbook.operators.columns import filter_not_null, with_non_null_column


def previous_year_value(value_col: str, *partition_cols: str) -> Column:
    """Return the previous calendar year's ``value_col`` within each partition, or null if that year is missing.

    Expects at most one row per year in each partition.
    """
    window = Window.partitionBy(*partition_cols).orderBy("incident_year")
    is_consecutive_year = lag("incident_year").over(window) + 1 == col("incident_year")
    return when(is_consecutive_year, lag(value_col).over(window))


def compute_hour_of_week_profile(incidents: DataFrame) -> DataFrame:
    """Compute counts and the arrest rate for each of the 168 hours of the week. Day 1 is Monday."""
    dated = with_non_null_column(
        incidents, "occurred_at", parse_timestamp(col("date_text"))
    )
    hour_of_week = (weekday("occurred_at") * 24 + hour("occurred_at")).alias("slot")
    counts = dated.groupBy(hour_of_week).agg(
        *outcome_count_aggs(), count_if("domestic").alias("domestic_reports")
    )
    hour_spine = incidents.sparkSession.range(7 * 24, numPartitions=1).select(
        col("id").cast("int").alias("slot")
    )
    # Safe to broadcast: counts has at most one row per hour of the week.
    filled = hour_spine.join(broadcast(counts), "slot", "left").fillna(0)
    return filled.select(
        (col("slot") / 24 + 1).cast("int").alias("day_of_week"),
        (col("slot") % 24).alias("hour"),
        "reports",
        "arrests",
        "domestic_reports",
        arrest_rate(),
    )


def compute_rolling_counts(incidents: DataFrame) -> DataFrame:
    """Compute daily district counts with rolling totals over 7 and 28 calendar days and the 28-day arrest rate."""
    dated = with_non_null_column(
        filter_not_null(incidents, "district"),
        "event_day",
        parse_date(col("date_text")),
    )
    district_window = Window.partitionBy("district").orderBy("day_no")

    def rolling_sum(name: str, days: int) -> Column:
        return F.sum(name).over(district_window.rangeBetween(1 - days, 0))

    daily_counts = tally(dated, "district", "event_day").withColumn(
        "day_no", unix_date("event_day")
    )
    return daily_counts.select(
        "district",
        "event_day",
        "reports",
        rolling_sum("reports", 7).alias("reports_7d"),
        rolling_sum("reports", 28).alias("reports_28d"),
        try_divide(rolling_sum("arrests", 28), rolling_sum("outcomes", 28)).alias(
            "arrest_rate_28d"
        ),
    )
