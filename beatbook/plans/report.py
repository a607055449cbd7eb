"""Analytics job that reports on types, locations, years and arrest rates in a single pass over the records."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from beatbook.analytics import overview
from beatbook.operators.columns import filter_not_null
from beatbook.operators.margins import aggregate_by_dimension
from beatbook.sources.output import OutputFolder
from beatbook.workspace import checkpoint_dataframe

SECTIONS = ("type", "location", "year", "overall", "type_rate")


def _format_section(
    df: DataFrame, item: Column, count_col: str = "reports"
) -> DataFrame:
    rate = (
        col("arrest_rate") if "arrest_rate" in df.columns else lit(None).cast("double")
    )
    return df.select(
        "rank_no",
        item.cast("string").alias("item"),
        col(count_col).alias("reports"),
        rate.alias("arrest_rate"),
    )


def write_reports(records: DataFrame, output: OutputFolder) -> DataFrame:
    """Write one ``<section>_report`` table per section plus ``yearly_chart``, and return the union of the sections."""
    dimensions = ("primary_type", "location_description", "incident_year")
    counts = checkpoint_dataframe(
        aggregate_by_dimension(records, dimensions, overview.outcome_count_aggs())
    )
    type_counts, location_counts, year_counts = (
        counts.filter(col("dimension") == dimension) for dimension in dimensions
    )
    top_locations = overview.get_top_by_count(
        filter_not_null(location_counts, "location_description"), "location_description"
    )
    sections = {
        "type": _format_section(
            overview.get_top_by_count(type_counts, "primary_type"), col("primary_type")
        ),
        "location": _format_section(top_locations, col("location_description")),
        "year": _format_section(
            overview.compute_trend(year_counts), col("incident_year"), "incidents"
        ),
        "overall": _format_section(
            overview.compute_overall_rate(year_counts).withColumn("rank_no", lit(1)),
            lit(None),
            "n_all",
        ),
        "type_rate": _format_section(
            overview.get_top_by_arrest_rate(type_counts, "primary_type"),
            col("primary_type"),
        ),
    }
    tables = {f"{name}_report": sections[name] for name in SECTIONS}
    written_tables = output.write_all(
        {**tables, "yearly_chart": overview.build_chart_series(year_counts)}
    )
    labelled_sections = [
        written_tables[f"{name}_report"].select(lit(name).alias("section"), "*")
        for name in SECTIONS
    ]
    return reduce(DataFrame.union, labelled_sections)
