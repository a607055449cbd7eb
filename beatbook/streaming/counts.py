"""Running counts of newly reported incidents. Amendments and withdrawals are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, trunc, when

from beatbook.analytics.overview import MIN_REPORTS, TOP_COUNT, arrest_rate, tally
from beatbook.functions.dates import parse_date, hours_interval, parse_timestamp
from beatbook.operators.columns import filter_not_null, with_non_null_column
from beatbook.operators.ranking import top_k
from beatbook.streaming.messages import deduplicate_new_reports
from beatbook.streaming.runner import LiveTable

LATE_AFTER_HOURS = 168

TYPE_RATES = LiveTable(
    "type_rates",
    "primary_type string, reports bigint, arrests bigint, arrest_rate double",
    ("primary_type",),
)
DAILY_COUNTS = LiveTable(
    "daily_counts",
    "event_day date, district int, reports bigint, arrests bigint, late_reports bigint",
    ("event_day", "district"),
)
WEEKLY_LOCATIONS = LiveTable(
    "weekly_locations",
    "week_start date, where_at string, reports bigint",
    ("week_start", "where_at"),
)
WEEKLY_HOTSPOTS = LiveTable(
    "weekly_hotspots",
    "week_start date, rank_no int, where_at string, reports bigint",
    ("week_start", "rank_no"),
)


def track_type_rates(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Track report and arrest counts per type. The arrest rate is null until a type has ``MIN_REPORTS`` reports."""
    counts = tally(
        deduplicate_new_reports(feed, "primary_type", "arrest"), "primary_type"
    )
    rates = counts.withColumn(
        "arrest_rate", when(col("reports") >= MIN_REPORTS, arrest_rate())
    )
    return TYPE_RATES.maintain(rates.drop("outcomes"), output_dir, interval)


def track_daily_counts(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Track counts per district and event date. Reports entered over a week after the event are counted separately."""
    dated_feed = with_non_null_column(
        feed, "occurred_at", parse_timestamp(col("date_text"))
    )
    reports = deduplicate_new_reports(
        dated_feed,
        col("occurred_at").cast("date").alias("event_day"),
        (
            col("updated_at") - col("occurred_at") > hours_interval(LATE_AFTER_HOURS)
        ).alias("is_late"),
        "district",
        "arrest",
    )
    is_late = col("is_late")
    counts = reports.groupBy("event_day", "district").agg(
        count_if(~is_late).alias("reports"),
        count_if(~is_late & col("arrest")).alias("arrests"),
        count_if(is_late).alias("late_reports"),
    )
    return DAILY_COUNTS.maintain(counts, output_dir, interval)


def track_weekly_hotspots(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Track the top ten location types by report count for each event week, starting on Monday.

    Counts never decrease, so only a week's previous top ten and its updated locations need to be reranked.
    """
    spark = feed.sparkSession
    located_feed = filter_not_null(
        feed.withColumnRenamed("location_description", "where_at"), "where_at"
    )
    dated_feed = with_non_null_column(
        located_feed, "week_start", trunc(parse_date(col("date_text")), "week")
    )
    counts = deduplicate_new_reports(dated_feed, *WEEKLY_LOCATIONS.keys).groupBy(
        *WEEKLY_LOCATIONS.keys
    )
    counts = counts.agg(count("*").alias("reports"))

    def recompute_hotspots(changed_counts: DataFrame) -> DataFrame:
        previous_hotspots = WEEKLY_HOTSPOTS.read(spark, output_dir).join(
            changed_counts, "week_start", "left_semi"
        )
        candidates = (
            previous_hotspots.drop("rank_no")
            .unionByName(changed_counts)
            .groupBy(*WEEKLY_LOCATIONS.keys)
        )
        candidates = candidates.agg(F.max("reports").alias("reports"))
        return top_k(
            candidates, [desc("reports"), "where_at"], TOP_COUNT, by=["week_start"]
        )

    WEEKLY_LOCATIONS.maintain(
        counts, output_dir, interval, derived={WEEKLY_HOTSPOTS: recompute_hotspots}
    )
    return WEEKLY_HOTSPOTS.read(spark, output_dir)
