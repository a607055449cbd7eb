"""Reconcile the incident table against the legacy system's copy and against its own deduplicated rows.

The two tables are unioned and aggregated instead of joined, so comparisons are null-safe and duplicate
rows cause no join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, greatest, lit, when

from beatbook.operators.margins import aggregate_by_dimension
from beatbook.upkeep.versions import get_current_versions

# Maps each compared dimension to its source column.
COMPARED_COLUMNS = {
    "type": "primary_type",
    "location": "location_description",
    "arrest": "arrest",
    "year": "incident_year",
}


def _union_systems(
    legacy_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return legacy_df.select(*columns, lit(True).alias("is_legacy")).union(
        current_df.select(*columns, lit(False))
    )


def _counts_by_system(suffix: str) -> list[Column]:
    is_legacy = col("is_legacy")
    return [
        count_if(is_legacy).alias(f"legacy_{suffix}"),
        count_if(~is_legacy).alias(f"current_{suffix}"),
    ]


def compare_counts(legacy_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compare legacy and current row counts for each type, non-null location, year and arrest flag."""
    counts_df = aggregate_by_dimension(
        _union_systems(legacy_df, current_df, list(COMPARED_COLUMNS.values())),
        COMPARED_COLUMNS,
        _counts_by_system("count"),
    )
    difference = col("current_count") - col("legacy_count")
    return counts_df.filter(
        (col("dimension") != "location") | col("value").isNotNull()
    ).select(
        col("dimension").alias("analysis"),
        col("value").alias("item"),
        "legacy_count",
        "current_count",
        difference.alias("difference"),
        (difference == 0).alias("is_match"),
    )


def count_duplicate_surplus(incidents_df: DataFrame) -> DataFrame:
    """Compare row counts per dimension value before and after deduplicating to each incident's current version."""
    return compare_counts(
        get_current_versions(incidents_df, *COMPARED_COLUMNS.values()), incidents_df
    ).select(
        "analysis",
        "item",
        col("current_count").alias("n_rows"),
        col("legacy_count").alias("n_incidents"),
        (col("difference") / col("current_count")).alias("surplus_share"),
    )


def compare_records(legacy_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return incidents that are missing from one system, or differ in row count or in a column's distinct values.

    An incident can't differ if each of its versions has the same row count in both systems, so only the few
    remaining candidates are compared column by column.
    """
    record_columns = ["incident_id", *COMPARED_COLUMNS.values()]
    legacy_rows = col("legacy_rows")
    current_rows = col("current_rows")
    version_counts_df = (
        _union_systems(legacy_df, current_df, record_columns)
        .groupBy(*record_columns)
        .agg(*_counts_by_system("rows"))
    )
    candidate_ids_df = version_counts_df.filter(legacy_rows != current_rows).select(
        "incident_id"
    )
    count_columns = ("legacy_rows", "current_rows")
    value_counts_df = aggregate_by_dimension(
        version_counts_df.join(candidate_ids_df, "incident_id", "left_semi"),
        COMPARED_COLUMNS,
        [F.sum(column).alias(column) for column in count_columns],
        by=["incident_id"],
        with_total=True,
    )

    in_one_system_only = (legacy_rows == 0) | (current_rows == 0)
    diff_flags = {
        f"{name}_differs": col("dimension") == name for name in COMPARED_COLUMNS
    }
    comparison_df = value_counts_df.groupBy("incident_id").agg(
        *[F.max(column).alias(column) for column in count_columns],
        *[
            bool_or(matches_dimension & in_one_system_only).alias(flag)
            for flag, matches_dimension in diff_flags.items()
        ],
    )
    status = (
        when(current_rows == 0, "only_legacy")
        .when(legacy_rows == 0, "only_current")
        .otherwise("changed")
    )
    return comparison_df.filter(
        (legacy_rows != current_rows) | greatest(*diff_flags)
    ).select(
        "incident_id",
        status.alias("status"),
        *count_columns,
        *[when(~in_one_system_only, col(flag)).alias(flag) for flag in diff_flags],
    )
