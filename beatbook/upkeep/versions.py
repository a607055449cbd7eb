"""Helpers for resolving the current version of an incident and filtering change feed messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from beatbook.operators.ranking import get_latest_records

# The latest updated_at wins, with message_id as the tiebreaker. Stored rows have no message_id, so they lose ties.
VERSION_ORDER = ("updated_at", "message_id")


def has_change_kind(*kinds: str) -> Column:
    """Return a predicate matching messages of the given kinds (``new``, ``amend`` or ``withdraw``)."""
    return col("change_kind").isin(*kinds)


def get_current_versions(incidents: DataFrame, *columns: str) -> DataFrame:
    """Return ``incident_id``, ``columns`` and ``updated_at`` for the latest version of each stored incident."""
    return get_latest_records(
        incidents.select("incident_id", *columns, "updated_at"),
        ["incident_id"],
        ["updated_at"],
    )


def new_reports(feed: DataFrame, *columns: str) -> DataFrame:
    """Return ``message_id`` and ``columns`` for new-incident messages, deduplicating redeliveries."""
    return feed.filter(has_change_kind("new")).select("message_id", *columns).distinct()
