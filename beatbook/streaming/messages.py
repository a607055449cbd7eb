"""Message deduplication for exactly-once processing of an at-least-once feed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from beatbook.upkeep.versions import has_change_kind


def deduplicate_messages(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``message_id`` and ``columns`` for each message's first delivery, however late its duplicates arrive.

    Streaming deduplication shuffles every row, so a heavily redelivered message would skew a single task.
    Duplicates within each Arrow batch are therefore dropped before the shuffle.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["message_id"].to_numpy(), return_index=True)[1]
            )

    projected = messages.select("message_id", *columns)
    return projected.mapInArrow(
        deduplicate_within_batches, projected.schema
    ).dropDuplicates(["message_id"])


def deduplicate_new_reports(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Apply :func:`deduplicate_messages` to the messages that report a new incident."""
    return deduplicate_messages(feed.filter(has_change_kind("new")), *columns)
