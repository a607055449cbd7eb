"""Tests that streaming results are consistent across micro-batches, restarts and mid-batch failures."""

import os
import shutil
import threading
import time
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from beatbook.catalog import QUERIES
from beatbook.learning import sql as learning_sql
from beatbook.learning.training import TrainingSet
from beatbook.plans import sql as plans_sql
from beatbook.sources.csv_export import stream_export
from beatbook.sources.schemas import EXPORT_HEADER
from beatbook.sources.tables import read_table, stream_folder
from beatbook.streaming import bursts, changes, counts, ingest, scoring, sql
from beatbook.streaming.retraining import Retrainer
from tests.helpers import (
    make_arrow_table,
    collect_sorted,
    assert_same_rows,
    date_text,
    run_duckdb,
    make_incident,
    make_message,
    pairwise_auc,
    make_dataframe,
    type_rate_auc,
    write_tables,
)

# Each entry is (job, table whose commit fails once, reference SQL for the expected result).
FEED_JOBS = [
    (counts.track_type_rates, "type_rates", sql.STREAM_ARREST_RATE_BY_TYPE),
    (counts.track_daily_counts, "daily_counts", sql.STREAM_DAILY_DISTRICT_COUNTS),
    (counts.track_weekly_hotspots, "weekly_hotspots", sql.STREAM_LOCATION_HOTSPOTS),
    (bursts.track_bursts, "block_bursts", sql.STREAM_BLOCK_BURSTS),
    (changes.track_incident_states, "incident_states", sql.STREAM_CURRENT_INCIDENTS),
    (changes.track_followups, "followups", sql.STREAM_ARREST_FOLLOWUPS),
]


class LandingZone:
    """A landing directory of Parquet files, streamed one file per micro-batch."""

    def __init__(self, spark, folder, table="incident_feed"):
        self.spark = spark
        self.folder = folder
        self.table = table
        folder.mkdir()

    def add(self, *batches):
        for batch in batches:
            pq.write_table(
                batch, self.folder / f"part-{len(list(self.folder.iterdir()))}.parquet"
            )
        return stream_folder(
            self.spark, str(self.folder), self.table, max_batch_bytes=1
        )


def _split_into_batches(data_dir, table):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return [
        arrow_table.take(list(range(start, arrow_table.num_rows, 4)))
        for start in range(4)
    ]


@pytest.mark.parametrize(
    ("job", "table", "statement"), FEED_JOBS, ids=[table for _, table, _ in FEED_JOBS]
)
def test_feed_job_resumes_after_mid_batch_failure(
    spark, awkward_dir, tmp_path, stop_before_commit, job, table, statement
):
    landing = LandingZone(spark, tmp_path / "feed")
    output_dir = str(tmp_path / "out")
    *initial_batches, last_batch = _split_into_batches(awkward_dir, "incident_feed")
    stop_before_commit(f"{table}/changes-00000001")
    with pytest.raises(StreamingQueryException):
        job(landing.add(*initial_batches), output_dir)
    assert_same_rows(
        job(landing.add(last_batch, initial_batches[0]), output_dir),
        run_duckdb(awkward_dir, statement),
    )


def test_monitor_counts_rows_exactly_once_after_failure(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    landing = LandingZone(spark, tmp_path / "scores", "model_scores")
    output_dir = str(tmp_path / "out")
    runs_df = read_table(spark, awkward_dir, "model_runs")
    batches = _split_into_batches(awkward_dir, "model_scores")
    stop_before_commit("daily_quality/changes-00000001")
    with pytest.raises(StreamingQueryException):
        scoring.monitor_runs(landing.add(*batches[:2]), runs_df, output_dir)
    result_df = scoring.monitor_runs(landing.add(*batches[2:]), runs_df, output_dir)
    assert_same_rows(result_df, run_duckdb(awkward_dir, sql.STREAM_MODEL_MONITOR))


def test_merge_into_store_resumes_after_failure(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    landing = LandingZone(spark, tmp_path / "feed")
    output_dir = str(tmp_path / "out")
    incidents_df = read_table(spark, awkward_dir, "incidents")
    batches = _split_into_batches(awkward_dir, "incident_feed")
    stop_before_commit("current_incidents/changes-00000002")
    with pytest.raises(StreamingQueryException):
        changes.merge_into_store(incidents_df, landing.add(*batches[:3]), output_dir)
    result_df = changes.merge_into_store(
        incidents_df, landing.add(batches[3]), output_dir
    )
    assert_same_rows(
        result_df, run_duckdb(awkward_dir, plans_sql.MERGE_FEED_INTO_INCIDENTS)
    )


def _assert_states_while_running(spark, tmp_path, job, read_state, steps):
    """Send each step's messages to the running stream and poll until ``read_state`` returns its expected rows."""
    landing = LandingZone(spark, tmp_path / "feed")
    output_dir = str(tmp_path / "out")
    job_thread = threading.Thread(
        target=job, args=(landing.add(), output_dir, "1 second")
    )
    job_thread.start()
    try:
        for i, (messages, expected) in enumerate(steps):
            pq.write_table(
                make_arrow_table("incident_feed", messages), tmp_path / "next.parquet"
            )
            (tmp_path / "next.parquet").rename(landing.folder / f"{i}.parquet")
            deadline = time.monotonic() + 90
            while collect_sorted(read_state(spark, output_dir)) != expected:
                assert time.monotonic() < deadline
                time.sleep(0.2)
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()


def test_late_report_merges_two_bursts_in_running_stream(spark, tmp_path):
    days = [datetime(2026, 1, 1, 9) + timedelta(days=offset) for offset in range(7)]
    reports = [
        make_message(i, date_text=date_text(day)) for i, day in enumerate(days, start=1)
    ]
    other_block_reports = [
        make_message(i, block="2 SIDE", date_text=date_text(days[0]))
        for i in (11, 12, 13)
    ]
    other_block_burst = ("2 SIDE", days[0], days[0], 3, 0)
    separate_bursts = [
        ("1 MAIN", days[0], days[2], 3, 0),
        ("1 MAIN", days[4], days[6], 3, 0),
        other_block_burst,
    ]
    merged_bursts = [("1 MAIN", days[0], days[6], 7, 0), other_block_burst]
    steps = [
        (reports[:3] + reports[4:] + other_block_reports, separate_bursts),
        ([reports[3]], merged_bursts),
    ]
    _assert_states_while_running(
        spark, tmp_path, bursts.track_bursts, bursts.read_bursts, steps
    )


def test_followups_skip_event_files_unrelated_to_batch(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "feed")
    output_dir = tmp_path / "out"
    reports = make_arrow_table("incident_feed", [make_message(i) for i in range(1, 41)])
    changes.track_followups(landing.add(reports), str(output_dir))
    snapshot_files = list(
        (output_dir / "arrest_events" / "snapshot-00000000").glob("*.parquet")
    )
    unrelated_files = [
        file
        for file in snapshot_files
        if 7 not in pq.read_table(file)["incident_id"].to_pylist()
    ]
    for file in unrelated_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not Parquet")
    amendment = make_arrow_table(
        "incident_feed", [make_message(99, "amend", 7, arrest=True)]
    )
    followups_df = changes.track_followups(landing.add(amendment), str(output_dir))
    assert unrelated_files and collect_sorted(followups_df) == [(7, 7, "THEFT", 99, 0)]


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "feed")
    output_dir = str(tmp_path / "out")
    counts.track_type_rates(
        landing.add(make_arrow_table("incident_feed", [make_message(1)])), output_dir
    )
    feed_df = landing.add(make_arrow_table("incident_feed", [make_message(2)]))
    old_timestamp = datetime(2001, 1, 1).timestamp()
    os.utime(landing.folder / "part-1.parquet", (old_timestamp, old_timestamp))
    assert collect_sorted(counts.track_type_rates(feed_df, output_dir)) == [
        ("THEFT", 2, 0, None)
    ]


def test_existing_table_without_checkpoint_raises(spark, tmp_path):
    feed_df = LandingZone(spark, tmp_path / "feed").add(
        make_arrow_table("incident_feed", [make_message(1)])
    )
    counts.track_type_rates(feed_df, str(tmp_path / "out"))
    shutil.copytree(tmp_path / "out" / "type_rates", tmp_path / "copy" / "type_rates")
    with pytest.raises(FileNotFoundError, match="type_rates_progress is missing"):
        counts.track_type_rates(feed_df, str(tmp_path / "copy"))


def test_running_stream_updates_table_after_each_batch(spark, tmp_path):
    steps = [([make_message(i)], [("THEFT", i, 0, None)]) for i in (1, 2)]
    _assert_states_while_running(
        spark, tmp_path, counts.track_type_rates, counts.TYPE_RATES.read, steps
    )


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    line = "1,C,01/02/2024 03:04:05 PM,B,THEFT,D,L,true,false,007,1,2,2024,01/03/2024 01:00:00 AM"

    def write_and_ingest(**line_counts):
        for name, n_lines in line_counts.items():
            (landing_dir / name).write_text(
                "\n".join([",".join(EXPORT_HEADER), *[line] * n_lines, "junk"])
            )
        loaded_df = ingest.load_files(
            stream_export(spark, str(landing_dir), max_batch_bytes=1),
            str(tmp_path / "out"),
        )
        return collect_sorted(
            loaded_df.select("file_name", "records", "complete_records")
        )

    assert write_and_ingest() == []
    first_result = write_and_ingest(**{"a b+c%41.csv": 2, "b.csv": 1})
    assert (
        first_result == write_and_ingest() == [("a b+c%41.csv", 3, 2), ("b.csv", 2, 1)]
    )
    assert write_and_ingest(**{"c.csv": 0}) == [*first_result, ("c.csv", 1, 0)]


def test_growing_archive_is_ingested_exactly_once_after_interrupted_restore(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    lines = pq.read_table(f"{awkward_dir}/incident_csv.parquet").to_pylist()
    initial_dir = write_tables(
        tmp_path / "early",
        incident_csv=[line for line in lines if line["file_name"] < "a"],
    )
    run_ingest = QUERIES["stream_csv_ingest"]
    output_dir = str(tmp_path / "out")
    assert_same_rows(
        run_ingest(spark, initial_dir, output_dir),
        run_duckdb(initial_dir, sql.STREAM_CSV_INGEST),
    )
    stop_before_commit("delivery=1")
    with pytest.raises(InterruptedError):
        run_ingest(spark, awkward_dir, output_dir)
    assert_same_rows(
        run_ingest(spark, awkward_dir, output_dir),
        run_duckdb(awkward_dir, sql.STREAM_CSV_INGEST),
    )


def test_scoring_reuses_model_after_restart(spark, medium_dir, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    data_dir.mkdir()
    landing = LandingZone(spark, data_dir / "incident_feed.parquet")
    batches = _split_into_batches(medium_dir, "incident_feed")
    pq.write_table(
        pq.read_table(f"{medium_dir}/incidents.parquet"), data_dir / "incidents.parquet"
    )
    landing.add(*batches[:2])
    QUERIES["stream_arrest_scoring"](spark, str(data_dir), output_dir)
    pq.write_table(make_arrow_table("incidents", []), data_dir / "incidents.parquet")
    landing.add(*batches[1:])
    scores_pdf = QUERIES["stream_arrest_scoring"](
        spark, str(data_dir), output_dir
    ).toPandas()

    train_pdf = run_duckdb(medium_dir, learning_sql.ASSEMBLE_FEATURES).to_pandas()
    messages_pdf = run_duckdb(
        medium_dir,
        """SELECT DISTINCT message_id, change_kind, primary_type, domestic, district, arrest::INT AS label,
                  hour(try_strptime(upper(date_text), '%m/%d/%Y %I:%M:%S %p')) AS hour
           FROM incident_feed WHERE change_kind <> 'withdraw'""",
    ).to_pandas()
    feature_cols = ["primary_type", "hour", "domestic", "district"]
    valid_pdf = messages_pdf[
        messages_pdf["primary_type"].isin(train_pdf["primary_type"])
    ].dropna(subset=feature_cols)
    assert sorted(scores_pdf["message_id"]) == sorted(valid_pdf["message_id"])
    (summary,) = spark.read.parquet(f"{output_dir}/scoring_summary").collect()
    assert (summary.n_scored, sum(summary)) == (
        len(valid_pdf),
        len(messages_pdf),
    ) and summary.n_unseen > 0
    joined_pdf = scores_pdf.merge(valid_pdf)
    assert joined_pdf.groupby(feature_cols)["probability"].nunique().max() == 1
    test_pdf = joined_pdf[joined_pdf["change_kind"] == "new"].dropna()
    assert (
        pairwise_auc(test_pdf["label"], test_pdf["probability"])
        >= type_rate_auc(train_pdf, test_pdf) - 0.03
    )


def test_challenger_is_promoted_only_when_it_outperforms_champion(
    spark, tmp_path, stop_before_commit
):
    landing = LandingZone(spark, tmp_path / "feed")
    output_dir = str(tmp_path / "out")
    ids = range(1, 401)
    incidents = [
        make_incident(i, primary_type="AB"[i % 2], arrest=i % 2 == 0) for i in ids
    ]
    no_drift_batch = [
        make_message(1000 + i, primary_type="AB"[i % 2], arrest=i % 2 == 0) for i in ids
    ]
    flipped_label_batch = [
        make_message(2000 + i, "amend", i, primary_type="AB"[i % 2], arrest=i % 2 == 1)
        for i in ids
    ] + [make_message(3000 + i, "withdraw", 1000 + i) for i in ids]

    def run_retrainer(*batches):
        feed_df = landing.add(
            *[make_arrow_table("incident_feed", batch) for batch in batches]
        )
        return Retrainer(spark, output_dir, ["logistic"]).follow(
            make_dataframe(spark, "incidents", incidents), feed_df
        )

    run_retrainer(no_drift_batch, no_drift_batch[:10])
    stop_before_commit("contests/changes-00000002")
    with pytest.raises(StreamingQueryException):
        run_retrainer(flipped_label_batch)

    def predict_with_champion():
        sample_df = make_dataframe(
            spark, "incidents", [make_incident(primary_type="A")]
        )
        return (
            Retrainer(spark, output_dir)
            .model_in_service()
            .score(sample_df)
            .first()
            .prediction
        )

    assert predict_with_champion() == 1
    history_df = run_retrainer().selectExpr(
        "generation",
        "n_train + n_holdout",
        "auc",
        "champion_generation",
        "champion_auc",
        "promoted",
        "in_service",
    )
    assert collect_sorted(history_df) == [
        (0, 400, 1.0, None, None, True, False),
        (1, 800, 1.0, 0, 1.0, False, False),
        (2, 400, 1.0, 0, 0.0, True, True),
    ]
    assert predict_with_champion() == 0


def test_promotes_best_challenger_and_skips_retraining_on_redelivery(
    spark, tmp_path, monkeypatch
):
    """Logistic regression can't rank the middle of three category indices first, so the forest wins and is kept on a tie."""
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    data_dir.mkdir()
    cases = [
        {"primary_type": primary_type, "arrest": primary_type == "B"}
        for primary_type in "AAAABBC" * 40
    ]
    incidents = [make_incident(i, **case) for i, case in enumerate(cases)]
    pq.write_table(
        make_arrow_table("incidents", incidents), data_dir / "incidents.parquet"
    )
    landing = LandingZone(spark, data_dir / "incident_feed.parquet")
    batch = make_arrow_table(
        "incident_feed",
        [make_message(1000 + i, **case) for i, case in enumerate(cases[:70])],
    )
    landing.add(batch)

    history_df = QUERIES["stream_retrain_and_promote"](spark, str(data_dir), output_dir)
    outcomes_df = history_df.selectExpr(
        "generation", "model_name", "auc = 1", "champion_name", "promoted", "in_service"
    )
    assert collect_sorted(outcomes_df) == [
        (0, "boosted", True, None, False, False),
        (0, "forest", True, None, True, True),
        (0, "logistic", False, None, False, False),
        *[
            (1, name, name != "logistic", "forest", False, False)
            for name in ("boosted", "forest", "logistic")
        ],
    ]
    landing.add(batch)
    monkeypatch.delattr(TrainingSet, "fit")
    assert collect_sorted(
        QUERIES["stream_retrain_and_promote"](spark, str(data_dir), output_dir)
    ) == collect_sorted(history_df)


def test_retraining_on_empty_input_promotes_no_model(spark, empty_dir):
    history = QUERIES["stream_retrain_and_promote"](spark, empty_dir).collect()
    assert len(history) == 3 and not any(
        row.promoted or row.in_service for row in history
    )
