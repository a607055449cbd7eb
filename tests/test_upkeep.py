"""Tests that the incident store and its summary are unaffected by batching, ordering, replays or interruptions."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from beatbook.catalog import QUERIES
from beatbook.plans import sql
from beatbook.sources.tables import read_table
from beatbook.upkeep.running_tally import compare_summaries, type_year_summary
from beatbook.upkeep.store import IncidentStore
from tests.helpers import (
    assert_same_rows,
    run_duckdb,
    make_incident,
    make_message,
    get_reference_sql,
    make_dataframe,
    write_tables,
)


def _make_feed_batches(spark, data_dir):
    feed_df = read_table(spark, data_dir, "incident_feed")
    return [
        feed_df.filter(col("message_id") % 3 == remainder) for remainder in (2, 0, 2, 1)
    ]


def test_store_apply_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    incidents_df = read_table(spark, awkward_dir, "incidents")
    for batch_df in _make_feed_batches(spark, awkward_dir):
        store = IncidentStore(spark, str(tmp_path))
        store.load(incidents_df)
        store.apply(batch_df)
    assert store.apply(read_table(spark, awkward_dir, "incident_feed")).isEmpty()
    assert_same_rows(
        store.incidents(), run_duckdb(awkward_dir, sql.MERGE_FEED_INTO_INCIDENTS)
    )


def test_interrupted_apply_leaves_store_unchanged(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    store = IncidentStore(spark, str(tmp_path))
    feed_df = read_table(spark, awkward_dir, "incident_feed")
    store.load(read_table(spark, awkward_dir, "incidents"))
    initial_state = store.incidents().toArrow()
    stop_before_commit("changes-00000001")
    with pytest.raises(InterruptedError):
        store.apply(feed_df)
    assert_same_rows(store.incidents(), initial_state)
    store.apply(feed_df)
    assert_same_rows(
        store.incidents(), run_duckdb(awkward_dir, sql.MERGE_FEED_INTO_INCIDENTS)
    )


def test_summary_updates_incrementally_and_recovers_from_failure_between_writes(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    summary = type_year_summary(spark, str(tmp_path))
    summary.load(read_table(spark, awkward_dir, "incidents"))
    batches = _make_feed_batches(spark, awkward_dir)
    stop_before_commit("counts/snapshot-00000001")
    with pytest.raises(InterruptedError):
        summary.apply(batches[0])
    for batch_df in batches:
        type_year_summary(spark, str(tmp_path)).apply(batch_df)
    result_df = compare_summaries(summary.table.written(0), summary.table.read())
    assert_same_rows(result_df, run_duckdb(awkward_dir, sql.REFRESH_SUMMARY_FROM_FEED))


@pytest.mark.parametrize(
    "name", ["merge_feed_into_incidents", "refresh_summary_from_feed"]
)
def test_rerun_upserts_new_and_updated_incidents(spark, tmp_path, name):
    april = datetime(2024, 4, 1)
    may = datetime(2024, 5, 1)
    initial_rows = [make_incident(1), make_incident(2), make_incident(3)]
    feed = [
        make_message(1, "withdraw", 2, updated_at=april),
        make_message(2, "amend", 3, primary_type="FED", updated_at=may),
    ]
    updated_rows = (
        initial_rows
        + [make_incident(4)]
        + [make_incident(i, primary_type="FIXED", updated_at=may) for i in (1, 2, 3)]
    )
    for label, incidents in (("first", initial_rows), ("later", updated_rows)):
        data_dir = write_tables(
            tmp_path / label, incidents=incidents, incident_feed=feed
        )
        assert_same_rows(
            QUERIES[name](spark, data_dir, str(tmp_path / "out")),
            run_duckdb(data_dir, get_reference_sql(name)),
        )


def _get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _find_snapshot_scan(plan):
    """Return the plan line for the bucketed snapshot scan and the lines of its ancestor operators."""
    lines_by_depth = {}
    for line in plan.splitlines():
        depth = re.search(r"\w", line).start()
        if "Bucketed: true" in line:
            return line, "\n".join(
                text for level, text in lines_by_depth.items() if level < depth
            )
        lines_by_depth[depth] = line
    raise AssertionError("The snapshot isn't scanned by bucket.")


def test_snapshot_is_not_shuffled_and_small_batch_prunes_buckets(
    spark, tmp_path, configure, monkeypatch
):
    store = IncidentStore(spark, str(tmp_path))
    store.load(
        make_dataframe(spark, "incidents", [make_incident(i) for i in range(100)])
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    feed_df = make_dataframe(spark, "incident_feed", [make_message(1, "amend", 5)])
    store.apply(feed_df)

    write_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        write_plans.append(_get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    store.apply(feed_df)
    for plan, n_buckets in (
        (_get_executed_plan(store.incidents()), 4),
        (_get_executed_plan(store.table.lookup(feed_df)), 1),
        (write_plans[0], 1),
    ):
        scan, ancestors = _find_snapshot_scan(plan)
        assert f"SelectedBucketsCount: {n_buckets} out of 4" in scan
        assert "Join" in ancestors and "Exchange" not in ancestors
