"""Spatial analytics: repeat incidents per block and hotspot detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, floor

from beatbook.functions.dates import parse_timestamp
from beatbook.operators.columns import filter_not_null, with_non_null_column
from beatbook.operators.components import find_grid_components
from beatbook.operators.timeline import with_event_history
from beatbook.upkeep.versions import get_current_versions

WEEK_SECONDS = 7 * 24 * 3600
CELL_METRES = 200


def compute_block_repeats(incidents: DataFrame) -> DataFrame:
    """For each incident, compute its block's prior 7-day counts and the time since the block's previous incident.

    Only the current version of each incident is used.
    """
    current = filter_not_null(
        get_current_versions(incidents, "block", "date_text", "primary_type"), "block"
    )
    dated = with_non_null_column(
        current, "occurred_at", parse_timestamp(col("date_text"))
    )
    return with_event_history(
        dated, "block", "occurred_at", "primary_type", WEEK_SECONDS, census=incidents
    ).select(
        "incident_id",
        "block",
        "occurred_at",
        col("n_prior").alias("prior_7d"),
        col("n_prior_same_kind").alias("prior_7d_same_type"),
        "seconds_since",
    )


def find_hotspot_areas(
    incidents: DataFrame, cell_metres: int = CELL_METRES
) -> DataFrame:
    """Find connected components of grid cells whose report count exceeds the mean over non-empty cells."""
    cell_cols = [
        floor(col(f"{axis}_coord") / cell_metres).cast("int").alias(f"cell_{axis}")
        for axis in "xy"
    ]
    cells = (
        filter_not_null(incidents, "x_coord", "y_coord")
        .groupBy(*cell_cols)
        .agg(count("*").alias("reports"))
    )
    # Integer division is safe: a count exceeds the mean if and only if it exceeds the floor of the mean.
    floored_mean = cells.agg(expr("sum(reports) div count(*)")).scalar()
    hotspot_cells = cells.filter(col("reports") > floored_mean)
    return find_grid_components(hotspot_cells, "reports").withColumnRenamed(
        "area_weight", "area_reports"
    )
