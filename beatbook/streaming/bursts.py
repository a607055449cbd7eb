"""Burst detection: sessionize each block's new reports with a maximum gap of 24 hours.

Reports on the same calendar day are always within that gap, so the stream pre-aggregates by block and day, which
also spreads a hot block across many tasks. Each micro-batch looks up the daily rows of the affected blocks and
replaces those blocks' burst lists, so two bursts are merged when a late report closes the gap between them.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    lag,
    struct,
)

from beatbook.functions.dates import hours_interval, parse_timestamp
from beatbook.operators.columns import filter_not_null, with_non_null_column
from beatbook.streaming.messages import deduplicate_new_reports
from beatbook.streaming.runner import LiveTable

MIN_BURST_REPORTS = 3

BLOCK_DAYS = LiveTable(
    "block_days",
    "block string, event_day date, first_at timestamp_ntz, last_at timestamp_ntz, reports bigint, arrests bigint",
    ("block", "event_day"),
    bucketed_by="block",
)
# The array size is bounded, since a block has at most one burst per calendar day.
BLOCK_BURSTS = LiveTable(
    "block_bursts",
    "block string, "
    "bursts array<struct<first_at: timestamp_ntz, last_at: timestamp_ntz, reports: bigint, arrests: bigint>>",
    ("block",),
    bucketed_by="block",
)


def detect_bursts(
    block_days: DataFrame, min_reports: int = MIN_BURST_REPORTS
) -> DataFrame:
    """Return bursts of at least ``min_reports`` reports, including ongoing ones. Expects one row per block and day."""
    block_window = Window.partitionBy("block").orderBy("event_day")
    starts_new_burst = col("first_at") - lag("last_at").over(
        block_window
    ) > hours_interval(24)
    return (
        block_days.withColumn("follows_a_gap", starts_new_burst)
        .withColumn("burst_no", count_if("follows_a_gap").over(block_window))
        .groupBy("block", "burst_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("reports").alias("reports"),
            F.sum("arrests").alias("arrests"),
        )
        .filter(col("reports") >= min_reports)
        .drop("burst_no")
    )


def read_bursts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per burst as of the last committed micro-batch. Safe to call while the stream is running."""
    return BLOCK_BURSTS.read(spark, output_dir).select("block", inline("bursts"))


def track_bursts(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update ``BLOCK_DAYS`` and ``BLOCK_BURSTS`` and return the bursts."""
    spark = feed.sparkSession
    dated_feed = with_non_null_column(
        filter_not_null(feed, "block"), "occurred_at", parse_timestamp(col("date_text"))
    )
    reports = deduplicate_new_reports(dated_feed, "block", "occurred_at", "arrest")
    block_days = reports.groupBy(
        "block", col("occurred_at").cast("date").alias("event_day")
    ).agg(
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
        count("*").alias("reports"),
        count_if("arrest").alias("arrests"),
    )

    def recompute_bursts(changed_days: DataFrame) -> DataFrame:
        bursts = detect_bursts(BLOCK_DAYS.open(spark, output_dir).lookup(changed_days))
        return bursts.groupBy("block").agg(
            collect_list(struct(*bursts.drop("block").columns)).alias("bursts")
        )

    BLOCK_DAYS.maintain(
        block_days, output_dir, interval, derived={BLOCK_BURSTS: recompute_bursts}
    )
    return read_bursts(spark, output_dir)
