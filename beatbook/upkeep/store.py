"""The current-state incident table: one row per incident, upserted from the change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from beatbook.operators.ranking import get_latest_records
from beatbook.sources.bucketed import build_pushdown_filter
from beatbook.sources.keyed_table import KeyedTable
from beatbook.sources.schemas import INCIDENT_COLUMNS, INCIDENT_TYPES, to_ddl
from beatbook.upkeep.versions import (
    VERSION_ORDER,
    get_current_versions,
    has_change_kind,
)

_VALUE_COLUMNS = INCIDENT_COLUMNS[1:-1]


class IncidentStore:
    """Stores the current version of every incident at ``path``, with the given value ``columns``.

    Each row records the change that produced it, and withdrawn incidents are retained as tombstones. A stale
    or duplicate message therefore never overwrites a newer one, regardless of how the feed is ordered or batched.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str] = _VALUE_COLUMNS
    ) -> None:
        self._columns = columns
        self._record = ["incident_id", *columns, "updated_at"]
        column_types = {name: INCIDENT_TYPES[name] for name in self._record}
        schema = to_ddl(
            {**column_types, "message_id": "bigint", "withdrawn": "boolean"}
        )
        self.table = KeyedTable(
            spark, path, schema, ["incident_id"], bucketed_by="incident_id"
        )

    def load(self, incidents: DataFrame) -> None:
        """Upsert the latest version of each incident, unless the same or a newer version is already stored."""
        change_metadata = {
            "message_id": lit(None).cast("bigint"),
            "withdrawn": lit(False),
        }
        self._write_newer(
            get_current_versions(incidents, *self._columns).withColumns(
                change_metadata
            ),
            self.table.layers(),
        )

    def apply(self, feed: DataFrame, prefetched: DataFrame | None = None) -> DataFrame:
        """Apply change messages atomically and return the changed rows.

        Only changed rows are written. Table reads are limited to the version columns and pruned by the feed's ids.
        The read is skipped entirely if the caller passes the stored rows for those ids as ``prefetched``.
        """
        changes = feed.select(
            *self._record, "message_id", has_change_kind("withdraw").alias("withdrawn")
        )
        layers = (
            self.table.layers(build_pushdown_filter(feed, "incident_id"))
            if prefetched is None
            else [prefetched]
        )
        self._write_newer(
            get_latest_records(changes, ["incident_id"], VERSION_ORDER), layers
        )
        return self.table.written(self.table.version)

    def incidents(self) -> DataFrame:
        """Return a snapshot of the current incidents, excluding withdrawn ones."""
        return self.table.read().filter(~col("withdrawn")).select(*self._record)

    def _write_newer(self, updates: DataFrame, layers: Sequence[DataFrame]) -> None:
        """Upsert the rows of ``updates`` that are new or have a higher version than the stored row.

        Versions increase monotonically, so each layer can be checked independently without merging the layers.
        """
        version = struct(*VERSION_ORDER)
        is_stale = (col("incident_id") == col("stored_id")) & (
            version <= col("stored_version")
        )
        for layer in layers:
            stored_versions = layer.select("incident_id", version).toDF(
                "stored_id", "stored_version"
            )
            updates = updates.join(stored_versions, is_stale, "left_anti")
        self.table.upsert(updates, self.table.version + 1)
