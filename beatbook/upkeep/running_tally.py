"""Materialized aggregates over the current incidents, updated from the change feed without a full recompute."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from beatbook.analytics.overview import tally
from beatbook.functions.rates import sum_or_zero
from beatbook.sources.keyed_table import KeyedTable
from beatbook.upkeep.store import IncidentStore
from beatbook.upkeep.versions import get_current_versions
from beatbook.workspace import checkpoint_dataframe

_SUMMARY_KEYS = ("primary_type", "incident_year")
_SUMMARY_COUNTS = ("reports", "arrests")


class IncrementalAggregate:
    """The result of ``aggregate_fn`` over the current incidents, materialized at ``path``.

    ``aggregate_fn`` groups incidents using the input ``columns``. In its result, ``measures`` are the additive
    columns, the first of which must be the row count; all other columns are grouping keys. Each change
    subtracts the incident's previous version from the aggregate and adds the new one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str],
        aggregate_fn: Callable[[DataFrame], DataFrame],
        measures: Sequence[str],
    ) -> None:
        self._store = IncidentStore(spark, f"{path}/counted_incidents", columns)
        self._columns = columns
        self._count = aggregate_fn
        self._measures = measures
        aggregated = aggregate_fn(self._store.incidents())
        keys = [name for name in aggregated.columns if name not in measures]
        self.table = KeyedTable(
            spark, f"{path}/counts", aggregated.schema.toNullable().toDDL(), keys
        )

    def load(self, incidents: DataFrame) -> DataFrame:
        """Upsert each incident's latest version unless a newer one is stored; return counts for ``incidents`` only."""
        is_initial_load = self._store.table.version < 0
        self._store.load(incidents)
        self._catch_up()
        return (
            self.table.read()
            if is_initial_load
            else self._count(get_current_versions(incidents, *self._columns))
        )

    def apply(self, feed: DataFrame) -> None:
        """Update the counts from change messages. Idempotent: previously applied messages have no effect."""
        self._catch_up()
        previous_rows = checkpoint_dataframe(self._store.table.lookup(feed))
        changed_rows = self._store.apply(feed, previous_rows)
        additions = self._count(changed_rows.filter(~col("withdrawn")))
        retractions = self._count(
            previous_rows.filter(~col("withdrawn")).join(
                changed_rows, "incident_id", "left_semi"
            )
        )
        retractions = retractions.withColumns(
            {name: -col(name) for name in self._measures}
        )
        partial_counts = (
            self.table.read().unionByName(additions).unionByName(retractions)
        )
        counts = partial_counts.groupBy(*self.table.keys).agg(
            *[F.sum(name).alias(name) for name in self._measures]
        )
        self.table.replace(
            counts.filter(col(self._measures[0]) > 0), self._store.table.version
        )

    def _catch_up(self) -> None:
        """Recompute the counts if they lag the store, e.g. on initial load or after a crash between the two writes."""
        version = self._store.table.version
        if self.table.version < version:
            self.table.replace(self._count(self._store.incidents()), version)


def type_year_summary(spark: SparkSession, path: str) -> IncrementalAggregate:
    """Return an incremental aggregate of report and arrest counts by type and year."""

    def count_by_type_and_year(incidents: DataFrame) -> DataFrame:
        return tally(incidents, *_SUMMARY_KEYS).select(*_SUMMARY_KEYS, *_SUMMARY_COUNTS)

    return IncrementalAggregate(
        spark, path, [*_SUMMARY_KEYS, "arrest"], count_by_type_and_year, _SUMMARY_COUNTS
    )


def compare_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return two snapshots of the type and year summary side by side, with 0 where a key is missing from one."""
    snapshots = [
        summary.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in _SUMMARY_COUNTS}
        )
        for suffix, summary in (("before", before), ("after", after))
    ]
    combined = snapshots[0].unionByName(snapshots[1], allowMissingColumns=True)
    count_columns = [name for name in combined.columns if name not in _SUMMARY_KEYS]
    return combined.groupBy(*_SUMMARY_KEYS).agg(
        *[sum_or_zero(name).alias(name) for name in count_columns]
    )
