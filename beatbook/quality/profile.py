"""Table profiling and missing data analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    inline,
    isnull,
    lag,
    length,
    lit,
    struct,
    when,
    year,
)

from beatbook.functions.dates import parse_date, is_valid_date_text, parse_timestamp
from beatbook.functions.rates import count_where, true_fraction
from beatbook.operators.columns import with_non_null_column
from beatbook.session import create_small_dataframe

MIN_GAP_DAYS = 7

_INTEGRAL_TYPES = ("boolean", "tinyint", "smallint", "int", "bigint")


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the position, name and type of each column."""
    columns = [(position, *column) for position, column in enumerate(df.dtypes, 1)]
    return create_small_dataframe(
        df.sparkSession, columns, "column_no int, column_name string, data_type string"
    )


def preview(df: DataFrame, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` rows as a new DataFrame. Writing a ``limit`` would launch a task per partition."""
    return create_small_dataframe(
        df.sparkSession, df.take(n_rows), df.schema.toNullable().toDDL()
    ).coalesce(1)


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column of a flat table: null and exact distinct counts, plus empty count and max length for strings.

    All columns are unpivoted to long format, so profiling needs only one scan and one large shuffle.
    """

    def build_value_struct(position: int, name: str, data_type: str) -> Column:
        value = col(f"`{name.replace('`', '``')}`")
        null_value = lit(None)
        int_value, text_value = (
            (value, null_value) if data_type in _INTEGRAL_TYPES else (null_value, value)
        )
        return struct(
            lit(position).alias("column_no"),
            int_value.cast("bigint").alias("whole"),
            text_value.cast("string").alias("text"),
        )

    unpivoted_df = df.select(
        inline(
            array(
                *[
                    build_value_struct(position, *column)
                    for position, column in enumerate(df.dtypes, 1)
                ]
            )
        )
    )
    is_null = col("whole").isNull() & col("text").isNull()
    value_counts = unpivoted_df.groupBy("column_no", "whole", "text").count()
    column_stats = value_counts.groupBy("column_no").agg(
        F.sum("count").alias("n_rows"),
        count_where(is_null, "count").alias("n_null"),
        count_if(~is_null).alias("n_distinct"),
        count_where(col("text") == "", "count").alias("n_empty"),
        F.max(length("text")).alias("max_length"),
    )
    # Safe to broadcast: the statistics have one row per column.
    profile = describe_schema(df).join(broadcast(column_stats), "column_no", "left")
    string_only_stats = {
        name: when(col("data_type") == "string", col(name))
        for name in ("n_empty", "max_length")
    }
    return profile.fillna(0, ["n_rows", "n_null", "n_distinct", "n_empty"]).withColumns(
        string_only_stats
    )


def summarize_cleaning_losses(incidents: DataFrame) -> DataFrame:
    """Return the row count and arrest rate for each combination of missing model inputs.

    The group with no flag set is the one that cleaning retains. A different rate in other groups suggests bias.
    """
    missing_stats = incidents.groupBy(
        isnull("district").alias("no_district"),
        isnull("primary_type").alias("no_type"),
        (~is_valid_date_text(col("date_text")).eqNullSafe(True)).alias("no_hour"),
        isnull("domestic").alias("no_domestic"),
        isnull("arrest").alias("no_label"),
    ).agg(count("*").alias("n_rows"), true_fraction("arrest").alias("arrest_rate"))
    # The unpartitioned window is safe: five flags yield at most 32 rows.
    row_share = col("n_rows") / F.sum("n_rows").over(Window.partitionBy())
    return missing_stats.select(
        *missing_stats.columns[:-1], row_share.alias("row_share"), "arrest_rate"
    )


def check_year_consistency(incidents: DataFrame) -> DataFrame:
    """For each ``incident_year``, count the dates that match it, fall in another year or can't be parsed."""
    year_matches = year("occurred_at").eqNullSafe(col("incident_year"))
    has_date = col("occurred_at").isNotNull()
    return (
        incidents.withColumn("occurred_at", parse_timestamp(col("date_text")))
        .groupBy("incident_year")
        .agg(
            count("*").alias("n_rows"),
            count_if(~has_date).alias("n_undated"),
            count_if(has_date & year_matches).alias("n_agree"),
            count_if(has_date & ~year_matches).alias("n_differ"),
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
        )
    )


def find_reporting_gaps(
    incidents: DataFrame, min_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Find gaps between reports of at least ``min_days`` consecutive calendar days with no incidents.

    At city scale these indicate missing data, which would appear in a trend as a drop in incidents.
    """
    days = (
        with_non_null_column(incidents, "day", parse_date(col("date_text")))
        .select("day")
        .distinct()
    )
    # The unpartitioned window is safe: there is only one row per calendar day.
    first_day = date_add(lag("day").over(Window.orderBy("day")), 1).alias("first_day")
    gaps = days.select(first_day, date_sub("day", 1).alias("last_day"))
    return gaps.withColumn("n_days", datediff("last_day", "first_day") + 1).filter(
        col("n_days") >= min_days
    )
