"""Analytics by district."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    try_divide,
    when,
)

from beatbook.analytics.overview import (
    MIN_REPORTS,
    TOP_COUNT,
    outcome_count_aggs,
    tally,
)
from beatbook.analytics.timing import previous_year_value
from beatbook.functions.dates import parse_hour
from beatbook.functions.rates import true_fraction
from beatbook.operators.columns import filter_not_null
from beatbook.operators.margins import aggregate_by_dimension
from beatbook.operators.ranking import top_k


def compute_yearly_series(incidents: DataFrame) -> DataFrame:
    """Compute yearly incident counts per district, with year-over-year growth and a running total."""
    counts = filter_not_null(incidents, "district", "incident_year").groupBy(
        "district", "incident_year"
    )
    counts = counts.agg(count("*").alias("incidents"))
    cumulative_window = Window.partitionBy("district").orderBy("incident_year")
    return counts.withColumn(
        "previous", coalesce(previous_year_value("incidents", "district"), lit(0))
    ).select(
        "*",
        (try_divide("incidents", "previous") - 1).alias("growth"),
        F.sum("incidents").over(cumulative_window).alias("running_total"),
    )


def build_scorecard(incidents: DataFrame) -> DataFrame:
    """Return volume, rates and the most frequent type, location and hour per district, including null."""
    counts = aggregate_by_dimension(
        incidents.withColumn("hour", parse_hour(col("date_text"))),
        ["primary_type", "location_description", "hour"],
        [
            count("*").alias("reports"),
            true_fraction("arrest").alias("arrest_rate"),
            true_fraction("domestic").alias("domestic_rate"),
        ],
        by=["district"],
        with_total=True,
    )

    def get_district_metric(name: str) -> Column:
        return F.max(when(col("dimension").isNull(), col(name))).alias(name)

    def get_most_frequent(name: str) -> Column:
        return F.min(when(col(name).isNotNull(), struct(-col("reports"), name)))[name]

    scorecard = counts.groupBy("district").agg(
        *map(get_district_metric, ("reports", "arrest_rate", "domestic_rate")),
        get_most_frequent("primary_type").alias("top_type"),
        get_most_frequent("location_description").alias("top_location"),
        get_most_frequent("hour").alias("peak_hour"),
    )
    city_share = col("reports") / incidents.agg(count("*")).scalar()
    return scorecard.select(
        *scorecard.columns[:2], city_share.alias("city_share"), *scorecard.columns[2:]
    )


def compute_mix_adjusted_rates(
    incidents: DataFrame, min_reports: int = MIN_REPORTS
) -> DataFrame:
    """Compare each district's observed arrests with those expected from citywide per-type rates.

    Incident type largely determines the outcome, so raw rates mostly reflect a district's type distribution.
    Districts below ``min_reports`` are excluded from the output but still contribute to the citywide rates.
    """
    counts = tally(
        filter_not_null(incidents, "district", "primary_type", "arrest"),
        "district",
        "primary_type",
    )
    type_window = Window.partitionBy("primary_type")
    type_rate = F.sum("arrests").over(type_window) / F.sum("reports").over(type_window)
    city_rate = counts.agg(F.sum("arrests") / F.sum("reports")).scalar()
    return (
        counts.withColumn("expected_arrests", col("reports") * type_rate)
        .groupBy("district")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("reports", "arrests", "expected_arrests")
            ]
        )
        .filter(col("reports") >= min_reports)
        .withColumn("arrest_ratio", try_divide("arrests", "expected_arrests"))
        .withColumn("adjusted_rate", col("arrest_ratio") * city_rate)
    )


def get_top_blocks(incidents: DataFrame, k: int = TOP_COUNT) -> DataFrame:
    """Return each district's top ``k`` street blocks by report count, with their share of the district total."""
    located = filter_not_null(incidents, "district", "block")
    counts = aggregate_by_dimension(
        located, ["block"], outcome_count_aggs(), by=["district"], with_total=True
    )
    # Take k + 1 rows: the district total has the highest count and a null block, so it always ranks first.
    top_rows = top_k(counts, [desc("reports"), "block"], k + 1, by=["district"])
    district_reports = F.max("reports").over(Window.partitionBy("district"))
    shares = top_rows.withColumn("district_share", col("reports") / district_reports)
    return filter_not_null(shares, "block").select(
        "district",
        (col("rank_no") - 1).alias("rank_no"),
        "block",
        "reports",
        "arrests",
        "district_share",
    )
