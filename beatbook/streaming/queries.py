"""Streaming jobs exposed as named queries over a data directory.

Each query processes the available files and returns its result. When rerun with the same ``output_dir``, it
resumes from its checkpoint and reads only new files; without one, it starts over in a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from beatbook.learning.model import ArrestModel
from beatbook.plans.modelling import train_and_save
from beatbook.sources.line_archive import restore_files, stream_restored
from beatbook.sources.tables import read_table, stream_table
from beatbook.streaming import bursts, changes, counts, ingest, retraining, scoring
from beatbook.workspace import scratch_dir


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch_dir(spark, "stream")


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the archived CSV files into a typed table and return per-file ingestion statistics."""
    job_dir = _folder(spark, output_dir)
    landing_dir = restore_files(read_table(spark, data_dir, "incident_csv"), job_dir)
    return ingest.load_files(stream_restored(spark, landing_dir), job_dir)


def stream_arrest_rate_by_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track running counts and arrest rates of new reports by type."""
    return counts.track_type_rates(
        stream_table(spark, data_dir, "incident_feed"), _folder(spark, output_dir)
    )


def stream_location_hotspots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the top ten location types for each week."""
    return counts.track_weekly_hotspots(
        stream_table(spark, data_dir, "incident_feed"), _folder(spark, output_dir)
    )


def stream_daily_district_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track running counts per district and event date, counting late reports separately."""
    return counts.track_daily_counts(
        stream_table(spark, data_dir, "incident_feed"), _folder(spark, output_dir)
    )


def stream_current_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the latest state of every incident in the feed."""
    return changes.track_incident_states(
        stream_table(spark, data_dir, "incident_feed"), _folder(spark, output_dir)
    )


def stream_block_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts of three or more new reports on one block with no gap longer than 24 hours."""
    return bursts.track_bursts(
        stream_table(spark, data_dir, "incident_feed"), _folder(spark, output_dir)
    )


def stream_arrest_followups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find reports whose label was amended from no arrest to arrest within 30 days."""
    return changes.track_followups(
        stream_table(spark, data_dir, "incident_feed"), _folder(spark, output_dir)
    )


def stream_arrest_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score new and amended incidents with a random forest that is saved on the first run and then reused."""
    job_dir = _folder(spark, output_dir)
    model_dir = f"{job_dir}/scoring_model"
    if not ArrestModel.exists(spark, model_dir):
        train_and_save(read_table(spark, data_dir, "incidents"), model_dir)
    feed = stream_table(spark, data_dir, "incident_feed")
    return scoring.score_messages(feed, ArrestModel.load(spark, model_dir), job_dir)


def stream_model_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each run's daily confusion counts, accuracy and mean score as its scores are logged."""
    scores = stream_table(spark, data_dir, "model_scores")
    runs = read_table(spark, data_dir, "model_runs")
    return scoring.monitor_runs(scores, runs, _folder(spark, output_dir))


def stream_retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain as the feed updates the incidents, and log which challengers replaced the champion."""
    incidents = read_table(spark, data_dir, "incidents")
    feed = stream_table(spark, data_dir, "incident_feed")
    return retraining.Retrainer(spark, _folder(spark, output_dir)).follow(
        incidents, feed
    )
