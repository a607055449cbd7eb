"""Streaming inference on incoming messages and monitoring of logged model scores."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, when

from beatbook.functions.confusion import confusion_counts, confusion_metrics
from beatbook.learning.model import ArrestModel
from beatbook.learning.prepare import SOURCE_COLUMNS
from beatbook.session import create_small_dataframe
from beatbook.sources.output import OutputFolder
from beatbook.streaming.messages import deduplicate_messages
from beatbook.streaming.runner import LiveTable, append
from beatbook.upkeep.versions import has_change_kind

log = logging.getLogger(__name__)

DAILY_QUALITY = LiveTable(
    "daily_quality",
    "run_id bigint, score_day date, model_name string, tn bigint, fp bigint, fn bigint, tp bigint, "
    "n_skipped bigint, accuracy double, mean_score double",
    ("run_id", "score_day"),
)


def score_messages(
    feed: DataFrame, model: ArrestModel, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Score new and amended incidents, append them to ``message_scores`` and return the successfully scored rows.

    Skipped messages are retained in the table with their status. Counts by status are included in every streaming
    progress report, and totals for the whole table are written to ``scoring_summary`` when the run ends.
    """
    spark, status = feed.sparkSession, col("status")
    status_counts = [
        count_if(status == name).alias(f"n_{name}")
        for name in ("ok", "incomplete", "unseen")
    ]
    messages = deduplicate_messages(
        feed.filter(has_change_kind("new", "amend")), "incident_id", *SOURCE_COLUMNS
    )
    scores = (
        model.score(messages).drop(*SOURCE_COLUMNS).observe("scoring", *status_counts)
    )
    table = append(scores, output_dir, "message_scores", interval)

    totals = table.agg(*status_counts).first()
    log.info(
        "Scored %d messages; skipped %d incomplete ones and %d with unseen categories",
        *totals,
    )
    summary = create_small_dataframe(
        spark, [totals], "n_scored bigint, n_incomplete bigint, n_unseen bigint"
    )
    OutputFolder(spark, output_dir).write("scoring_summary", summary)
    return table.filter(status == "ok").drop("status")


def monitor_runs(
    scores: DataFrame, runs: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Track confusion counts, accuracy and mean score per run and scoring date. Logged rows are not deduplicated."""
    mean_score = avg(when(col("score").between(0, 1), col("score"))).alias("mean_score")
    metrics = scores.groupBy("run_id", col("scored_at").cast("date").alias("score_day"))
    metrics = metrics.agg(*confusion_counts(), mean_score).withColumn(
        "accuracy", confusion_metrics()["accuracy"]
    )
    enriched_metrics = metrics.join(
        runs.select("run_id", "model_name"), "run_id", "left"
    )
    return DAILY_QUALITY.maintain(enriched_metrics, output_dir, interval)
