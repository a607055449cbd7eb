"""Core analytics: incident types, locations, yearly trends and arrest rates.

Ranking functions take the output of :func:`tally`, so a job can reuse one aggregation for several rankings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    grouping,
    try_divide,
)

from beatbook.functions.display import format_fraction
from beatbook.functions.rates import sum_or_zero
from beatbook.operators.columns import filter_not_null
from beatbook.operators.ranking import top_k

TOP_COUNT = 10
TOP_RATE_COUNT = 15
# Rates of smaller groups are too noisy to rank or publish.
MIN_REPORTS = 100

_HOTSPOTS_SQL = """
    WITH busiest AS (
        SELECT location_description AS where_at, count(*) AS reports
        FROM IDENTIFIER(:view)
        WHERE location_description IS NOT NULL
        GROUP BY ALL
        ORDER BY reports DESC, where_at
        LIMIT :k
    )
    SELECT row_number() OVER (ORDER BY reports DESC, where_at) AS rank_no, where_at, reports
    FROM busiest
"""


def outcome_count_aggs() -> list[Column]:
    """Return aggregate expressions that count ``reports``, ``arrests`` and non-null ``outcomes``."""
    return [
        count("*").alias("reports"),
        count_if("arrest").alias("arrests"),
        count("arrest").alias("outcomes"),
    ]


def rollup_count_aggs() -> list[Column]:
    """Return aggregate expressions that roll up :func:`tally` counts to a coarser grain."""
    return [
        sum_or_zero(name).alias(name) for name in ("reports", "arrests", "outcomes")
    ]


def arrest_rate() -> Column:
    """Return ``arrests / outcomes`` as a column, which is null when there are no known outcomes."""
    return try_divide("arrests", "outcomes").alias("arrest_rate")


def tally(incidents: DataFrame, *keys: Column | str) -> DataFrame:
    """Group by ``keys`` and aggregate with :func:`outcome_count_aggs`. Null keys form their own groups."""
    return incidents.groupBy(*keys).agg(*outcome_count_aggs())


def get_top_by_count(
    counts: DataFrame, key: str, k: int | None = TOP_COUNT
) -> DataFrame:
    """Return the top ``k`` values of ``key`` by report count."""
    return top_k(counts.select(key, "reports"), [desc("reports"), key], k).select(
        "rank_no", key, "reports"
    )


def get_top_by_arrest_rate(
    counts: DataFrame,
    key: str,
    k: int | None = TOP_RATE_COUNT,
    min_reports: int = MIN_REPORTS,
) -> DataFrame:
    """Return the top ``k`` values of ``key`` by arrest rate, among those with at least ``min_reports`` reports."""
    rates = counts.filter(col("reports") >= min_reports).select(
        key, "reports", arrest_rate()
    )
    return top_k(rates, [desc_nulls_last("arrest_rate"), key], k).select(
        "rank_no", key, "reports", "arrest_rate"
    )


def compute_trend(counts: DataFrame, key: str = "incident_year") -> DataFrame:
    """Return per-period counts with row numbers in ascending period order, nulls first."""
    return top_k(counts.select(key, col("reports").alias("incidents")), [key], None)


def build_chart_series(counts: DataFrame, key: str = "incident_year") -> DataFrame:
    """Return counts sorted by period for plotting, excluding the null period."""
    return (
        filter_not_null(counts, key)
        .select(key, col("reports").alias("incidents"))
        .orderBy(key)
    )


def compute_overall_rate(counts: DataFrame) -> DataFrame:
    """Roll up ``counts`` into a single row of totals and arrest rates.

    ``arrest_rate`` treats null outcomes as non-arrests, while ``known_rate`` excludes them.
    """
    reports = col("reports")
    arrests = col("arrests")
    outcomes = col("outcomes")
    return counts.agg(*rollup_count_aggs()).select(
        reports.alias("n_all"),
        arrests.alias("n_arrests"),
        (reports - outcomes).alias("n_unknown"),
        try_divide(arrests, reports).alias("arrest_rate"),
        try_divide(arrests, outcomes).alias("known_rate"),
        format_fraction(arrests, reports).alias("summary"),
    )


def query_location_hotspots(
    spark: SparkSession, view: str, k: int = TOP_COUNT
) -> DataFrame:
    """Query a view or catalog table with Spark SQL for the top ``k`` location types by report count."""
    return spark.sql(_HOTSPOTS_SQL, args={"view": view, "k": k})


def cube(incidents: DataFrame) -> DataFrame:
    """Compute counts and arrest rates for every grouping set of type, district and year.

    The ``by_`` flags distinguish subtotals from nulls in the data. The cube runs on counts pre-aggregated
    at the finest grain to avoid expanding each incident row into eight grouping sets.
    """
    flag_to_key = {
        "by_type": "primary_type",
        "by_district": "district",
        "by_year": "incident_year",
    }
    keys = list(flag_to_key.values())
    grouping_flags = [
        (grouping(key) == 0).alias(flag) for flag, key in flag_to_key.items()
    ]
    subtotals = (
        tally(incidents, *keys).cube(*keys).agg(*grouping_flags, *rollup_count_aggs())
    )
    return subtotals.select(*flag_to_key, *keys, "reports", "arrests", arrest_rate())
