"""Analytics by incident type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, rank, struct, try_divide, when

from beatbook.analytics.overview import (
    MIN_REPORTS,
    arrest_rate,
    rollup_count_aggs,
    tally,
)
from beatbook.analytics.timing import previous_year_value
from beatbook.functions.rates import true_fraction, sum_or_zero
from beatbook.operators.columns import filter_not_null


def rank_types_by_year(incidents: DataFrame) -> DataFrame:
    """Return each type's yearly share, arrest rate, rank and previous-year rank. Ties share a rank."""
    counts = tally(
        filter_not_null(incidents, "incident_year", "primary_type"),
        "incident_year",
        "primary_type",
    )
    year_window = Window.partitionBy("incident_year")
    ranked = counts.select(
        "incident_year",
        "primary_type",
        "reports",
        (col("reports") / F.sum("reports").over(year_window)).alias("year_share"),
        arrest_rate(),
        rank().over(year_window.orderBy(desc("reports"))).alias("rank_no"),
    )
    return ranked.withColumn(
        "previous_rank", previous_year_value("rank_no", "primary_type")
    )


def compare_domestic_arrest_rates(
    incidents: DataFrame, min_reports: int = MIN_REPORTS
) -> DataFrame:
    """Compare domestic and non-domestic arrest rates by type.

    Only includes types with at least ``min_reports`` rows where ``domestic`` and ``arrest`` are both non-null.
    """
    domestic = col("domestic")
    arrest = col("arrest")
    grouped = filter_not_null(incidents, "domestic", "arrest").groupBy("primary_type")
    rates = grouped.agg(
        count_if(domestic).alias("n_domestic"),
        count_if(~domestic).alias("n_other"),
        true_fraction(when(domestic, arrest)).alias("domestic_rate"),
        true_fraction(when(~domestic, arrest)).alias("other_rate"),
    )
    frequent_types = rates.filter(col("n_domestic") + col("n_other") >= min_reports)
    return frequent_types.withColumn(
        "rate_ratio", try_divide("domestic_rate", "other_rate")
    )


def classify_arrest_rate_regimes(
    incidents: DataFrame, min_reports: int = MIN_REPORTS
) -> DataFrame:
    """Classify each frequent type into a low or high arrest rate ``regime``.

    Officer-detected offences nearly always end in an arrest, while those reported after the fact rarely do.
    The threshold maximises the explained variance of the outcomes, like a decision tree's first split on
    type. If all rates are equal, there is no valid split and the regime is null.
    """
    counts = tally(incidents, "primary_type").filter(
        (col("reports") >= min_reports) & (col("outcomes") > 0)
    )
    # Unpartitioned windows are safe here: the input has only one row per frequent type.
    all_types = Window.partitionBy()
    cumulative_window = Window.orderBy("arrest_rate")
    n_low, arrests_low = (
        F.sum(name).over(cumulative_window) for name in ("outcomes", "arrests")
    )
    n_high = F.sum("outcomes").over(all_types) - n_low
    arrests_high = F.sum("arrests").over(all_types) - arrests_low
    rate_diff = try_divide(arrests_high, n_high) - arrests_low / n_low
    splits = counts.select("*", arrest_rate()).withColumn(
        "explained", rate_diff * rate_diff * n_low * n_high
    )

    best_split = F.max(
        when(col("explained").isNotNull(), struct("explained", "arrest_rate"))
    ).over(all_types)
    is_high = col("arrest_rate") > best_split["arrest_rate"]
    regime_window = Window.partitionBy("regime")
    regime_rate = F.sum("arrests").over(regime_window) / F.sum("outcomes").over(
        regime_window
    )
    return splits.withColumn(
        "regime", when(is_high, "high").when(~is_high, "low")
    ).select(
        "primary_type",
        "reports",
        "arrest_rate",
        "regime",
        regime_rate.alias("regime_rate"),
    )


def decompose_yearly_rate_change(incidents: DataFrame) -> DataFrame:
    """Apply the Kitagawa decomposition to the year-over-year ``change`` in arrest rate.

    ``rate_effect`` comes from changes in per-type arrest rates and ``mix_effect`` from changes in the type
    distribution. The two sum to ``change``. All three are null if the previous calendar year is missing.
    Incidents with a null year or outcome are excluded.
    """
    counts = tally(
        filter_not_null(incidents, "incident_year", "arrest"),
        "incident_year",
        "primary_type",
    )
    share = col("reports") / F.sum("reports").over(Window.partitionBy("incident_year"))
    prev_rate, prev_share = (
        previous_year_value(name, "primary_type") for name in ("arrest_rate", "share")
    )
    yearly_rates = (
        counts.select("*", arrest_rate(), share.alias("share"))
        .withColumn(
            "effect", (col("arrest_rate") - prev_rate) * (col("share") + prev_share) / 2
        )
        .groupBy("incident_year")
        .agg(*rollup_count_aggs(), sum_or_zero("effect").alias("effect"))
        .select("incident_year", "reports", arrest_rate(), "effect")
    )
    return (
        yearly_rates.withColumn(
            "change", col("arrest_rate") - previous_year_value("arrest_rate")
        )
        .withColumn("rate_effect", when(col("change").isNotNull(), col("effect")))
        .withColumn("mix_effect", col("change") - col("rate_effect"))
        .drop("effect")
    )
