"""Streaming jobs that track changes to individual incidents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from beatbook.functions.dates import hours_interval, seconds_between
from beatbook.operators.timeline import asof_join_forward
from beatbook.streaming.messages import deduplicate_messages
from beatbook.streaming.runner import LiveTable, run
from beatbook.upkeep.store import IncidentStore
from beatbook.upkeep.versions import VERSION_ORDER, has_change_kind
from beatbook.workspace import checkpoint_dataframe

FOLLOWUP_HOURS = 720

INCIDENT_STATES = LiveTable(
    "incident_states",
    "incident_id bigint, message_id bigint, updated_at timestamp_ntz, withdrawn boolean, primary_type string, "
    "location_description string, district int, arrest boolean, n_messages bigint",
    ("incident_id",),
    bucketed_by="incident_id",
)
ARREST_EVENTS = LiveTable(
    "arrest_events",
    "message_id bigint, incident_id bigint, primary_type string, updated_at timestamp_ntz, arrest boolean",
    ("incident_id", "message_id"),
    bucketed_by="incident_id",
)
FOLLOWUPS = LiveTable(
    "followups",
    "message_id bigint, incident_id bigint, primary_type string, followup_id bigint, wait_seconds bigint",
    ("message_id",),
    bucketed_by="message_id",
)


def merge_into_store(
    incidents: DataFrame, feed: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Seed ``current_incidents`` from ``incidents``, merge the feed into it and return the current incidents.

    The stream is stateless because the store ignores duplicate and stale messages.
    """
    spark = feed.sparkSession
    store = IncidentStore(spark, f"{output_dir}/current_incidents")
    store.load(incidents)
    writer = feed.writeStream.foreachBatch(lambda batch, _: store.apply(batch))
    run(spark, writer, store.table.path, interval)
    return store.incidents()


def track_incident_states(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Track the latest message and message count per incident. Withdrawn incidents are retained and flagged."""
    flagged_feed = feed.withColumn("withdrawn", has_change_kind("withdraw"))
    value_columns = (
        "withdrawn",
        "primary_type",
        "location_description",
        "district",
        "arrest",
    )
    states = (
        deduplicate_messages(flagged_feed, "incident_id", "updated_at", *value_columns)
        .groupBy("incident_id")
        .agg(
            F.max(struct(*VERSION_ORDER, *value_columns)).alias("latest"),
            count("*").alias("n_messages"),
        )
    )
    return INCIDENT_STATES.maintain(
        states.select("incident_id", "latest.*", "n_messages"), output_dir, interval
    )


def match_followups(events: DataFrame) -> DataFrame:
    """Match each non-arrest event to the same incident's next arrest, if it occurs within 30 days."""
    reports = events.filter(~col("arrest"))
    arrests = events.filter("arrest")
    reported_at = col("updated_at")
    amended_at = col("upcoming.updated_at")
    return (
        asof_join_forward(reports, arrests, "incident_id", "updated_at", "message_id")
        .filter(amended_at - reported_at <= hours_interval(FOLLOWUP_HOURS))
        .select(
            "message_id",
            "incident_id",
            "primary_type",
            col("upcoming.message_id").alias("followup_id"),
            seconds_between(reported_at, amended_at).alias("wait_seconds"),
        )
    )


def track_followups(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Match each new report without an arrest to the first amendment that records one.

    Events can arrive out of order, and a better match can arrive at any time. Both event types are therefore
    stored by incident, and each micro-batch looks up the affected incidents and recomputes their matches.
    """
    spark = feed.sparkSession
    is_relevant = (has_change_kind("new") & ~col("arrest")) | (
        has_change_kind("amend") & col("arrest")
    )
    events = deduplicate_messages(
        feed.filter(is_relevant), "incident_id", "primary_type", "updated_at", "arrest"
    )

    def recompute_followups(new_events: DataFrame) -> DataFrame:
        return match_followups(
            checkpoint_dataframe(
                ARREST_EVENTS.open(spark, output_dir).lookup(new_events)
            )
        )

    ARREST_EVENTS.maintain(
        events, output_dir, interval, derived={FOLLOWUPS: recompute_followups}
    )
    return FOLLOWUPS.read(spark, output_dir)
