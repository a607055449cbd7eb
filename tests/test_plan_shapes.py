"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from beatbook.catalog import QUERIES
from beatbook.learning.prepare import filter_complete_rows
from beatbook.sources.csv_export import parse_lines
from beatbook.sources.tables import read_table
from beatbook.upkeep.versions import get_current_versions
from tests.helpers import (
    assert_same_rows,
    run_duckdb,
    get_query_plan,
    get_reference_sql,
)

# These queries eagerly materialize an intermediate result while building their DataFrame.
STAGED_QUERIES = {"hotspot_areas", "auc_approximate"}
LAZY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("analytics", "quality", "evaluation")
    and name not in STAGED_QUERIES
]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_queries_are_lazy_and_avoid_python_udfs_and_cross_joins(spark, small_dir, name):
    spark.sparkContext.setJobGroup(name, "building the plan")
    try:
        plan = get_query_plan(QUERIES[name](spark, small_dir))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("type_frequency", {"primary_type"}),
        ("location_hotspots", {"location_description"}),
        ("yearly_trend", {"incident_year"}),
        ("overall_arrest_rate", {"arrest"}),
        ("incident_cube", {"primary_type", "arrest", "district", "incident_year"}),
        ("top_blocks_per_district", {"block", "arrest", "district"}),
        (
            "feature_information_gain",
            {"date_text", "primary_type", "arrest", "domestic", "district"},
        ),
        ("threshold_curve", {"run_id", "label", "score"}),
    ],
)
def test_query_uses_single_scan_with_column_pruning(spark, small_dir, name, columns):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(QUERIES[name](spark, small_dir))
    )
    assert set(re.findall(r"(\w+):", schema)) == columns


def test_null_filters_are_pushed_down_and_dates_are_validated_once(spark, small_dir):
    plan = get_query_plan(QUERIES["drop_incomplete_rows"](spark, small_dir))
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert set(re.findall(r"IsNotNull\((\w+)\)", pushed_filters)) >= {
        "primary_type",
        "district",
        "domestic",
        "arrest",
    }
    assert plan.count("RLIKE(date_text") == 1


def test_downstream_filters_do_not_duplicate_csv_parsing(spark, small_dir):
    assert (
        get_query_plan(
            filter_complete_rows(
                parse_lines(read_table(spark, small_dir, "incident_csv"))
            )
        ).count("from_csv(")
        == 1
    )


def test_top_k_limit_is_applied_before_shuffle(spark, small_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        QUERIES["location_hotspots"](spark, small_dir)
    )
    assert re.search(
        r"row_number\(\), 11, Partial",
        get_query_plan(QUERIES["top_blocks_per_district"](spark, small_dir)),
    )


def test_incident_versions_are_partially_deduplicated_before_shuffle(spark, small_dir):
    plan = get_query_plan(
        get_current_versions(read_table(spark, small_dir, "incidents"), "block")
    )
    assert re.search(r"row_number\(\), 1, Partial", plan)


def test_skewed_and_non_skewed_blocks_share_one_record_scan(
    spark, small_dir, configure
):
    # AQE reuses the same exchanges, but the plan only shows the reuse after the query has run.
    configure({"spark.sql.adaptive.enabled": "false"})
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_query_plan(QUERIES["repeat_incidents_on_block"](spark, small_dir)),
    )
    assert len(schemas) == 2 and "block:string" in schemas


@pytest.mark.parametrize(
    "name",
    ["ingest_incident_csv", "overall_arrest_rate", "auc_exact", "threshold_curve"],
)
def test_results_do_not_depend_on_session_settings(spark, awkward_dir, configure, name):
    configure(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "Pacific/Apia",
        }
    )
    assert_same_rows(
        QUERIES[name](spark, awkward_dir),
        run_duckdb(awkward_dir, get_reference_sql(name)),
    )
