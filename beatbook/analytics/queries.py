"""Named queries that run the descriptive analytics against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.analytics import (
    categories,
    districts,
    estimates,
    overview,
    places,
    timing,
)
from beatbook.sources.tables import read_table


def type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 incident types by report count."""
    counts = overview.tally(read_table(spark, data_dir, "incidents"), "primary_type")
    return overview.get_top_by_count(counts, "primary_type").withColumnRenamed(
        "reports", "tally"
    )


def location_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 location types via SQL, leaving the ``incidents`` temp view registered for reuse."""
    read_table(spark, data_dir, "incidents").createOrReplaceTempView("incidents")
    return overview.query_location_hotspots(spark, "incidents")


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report counts per recorded year, numbered in chronological order."""
    return overview.compute_trend(
        overview.tally(read_table(spark, data_dir, "incidents"), "incident_year")
    )


def yearly_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citywide yearly counts for plotting, excluding the null year."""
    return overview.build_chart_series(
        overview.tally(read_table(spark, data_dir, "incidents"), "incident_year")
    )


def overall_arrest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall arrest count and rate, with a formatted summary string."""
    return overview.compute_overall_rate(
        overview.tally(read_table(spark, data_dir, "incidents"))
    )


def arrest_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 types by arrest rate, among those with at least 100 reports."""
    counts = overview.tally(read_table(spark, data_dir, "incidents"), "primary_type")
    return overview.get_top_by_arrest_rate(counts, "primary_type")


def incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report counts and arrest rates by type, district and year, with all subtotals."""
    return overview.cube(read_table(spark, data_dir, "incidents"))


def type_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each type's yearly share, arrest rate, rank and previous-year rank."""
    return categories.rank_types_by_year(read_table(spark, data_dir, "incidents"))


def domestic_arrest_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare domestic and non-domestic arrest rates by type."""
    return categories.compare_domestic_arrest_rates(
        read_table(spark, data_dir, "incidents")
    )


def arrest_rate_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify frequent types into low and high arrest rate regimes."""
    return categories.classify_arrest_rate_regimes(
        read_table(spark, data_dir, "incidents")
    )


def arrest_rate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-over-year change in arrest rate into rate and type-mix effects."""
    return categories.decompose_yearly_rate_change(
        read_table(spark, data_dir, "incidents")
    )


def district_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly counts per district for plotting, with year-over-year growth and a running total."""
    return districts.compute_yearly_series(read_table(spark, data_dir, "incidents"))


def district_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, rates and the most frequent type, location and hour per district."""
    return districts.build_scorecard(read_table(spark, data_dir, "incidents"))


def district_mix_adjusted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return district arrest rates adjusted for each district's type distribution."""
    return districts.compute_mix_adjusted_rates(
        read_table(spark, data_dir, "incidents")
    )


def top_blocks_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's top 10 street blocks by report count."""
    return districts.get_top_blocks(read_table(spark, data_dir, "incidents"))


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report counts and arrest rates for each of the 168 hours of the week."""
    return timing.compute_hour_of_week_profile(read_table(spark, data_dir, "incidents"))


def rolling_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily district counts with rolling 7-day and 28-day totals and the 28-day arrest rate."""
    return timing.compute_rolling_counts(read_table(spark, data_dir, "incidents"))


def repeat_incidents_on_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident, return its block's prior 7-day counts and the time since the block's previous incident."""
    return places.compute_block_repeats(read_table(spark, data_dir, "incidents"))


def hotspot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group 200-metre grid cells with above-average report counts into connected components."""
    return places.find_hotspot_areas(read_table(spark, data_dir, "incidents"))


def sampled_arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-type counts and arrest rates from a 5% sample, with confidence intervals for the rates."""
    return estimates.estimate_rates_from_sample(
        read_table(spark, data_dir, "incidents")
    )


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct case and block counts per district and citywide."""
    return estimates.estimate_distinct_counts(read_table(spark, data_dir, "incidents"))


def approx_heavy_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blocks that account for about 0.2% of reports or more, with approximate counts."""
    return estimates.find_frequent_blocks(read_table(spark, data_dir, "incidents"))
