"""Helpers for writing streams to tables with exactly-once semantics."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from beatbook.session import is_local, overridden
from beatbook.sources import filesystem
from beatbook.sources.keyed_table import KeyedTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the streaming configs not set on the session. A query copies them when it starts."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and each has its own state store to open and commit.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    table_path: str,
    interval: str | None,
    must_resume: bool = False,
) -> None:
    """Run a streaming query until all available data is processed or, with an ``interval``, until it is stopped.

    The checkpoint is stored next to the target table. Set ``must_resume`` if that table already has committed
    batch ids: without its checkpoint, the query would reuse those ids and new batches would be skipped as replays.
    """
    checkpoint_dir = f"{table_path}_progress"
    if must_resume and not filesystem.child_names(spark, checkpoint_dir):
        raise FileNotFoundError(
            f"{checkpoint_dir} is missing. Restore it, or start again in a new output folder."
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with overridden(spark, _stream_defaults(spark)):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append(
    df: DataFrame, output_dir: str, table_name: str, interval: str | None = None
) -> DataFrame:
    """Append a stream to the Parquet table ``table_name`` and return the table."""
    spark = df.sparkSession
    path = f"{output_dir}/{table_name}"
    writer = df.writeStream.format("parquet").option("path", path)
    run(
        spark,
        writer,
        path,
        interval,
        must_resume=bool(filesystem.child_names(spark, path)),
    )
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class LiveTable:
    """A keyed result table maintained by a streaming query. Other applications can read it concurrently."""

    name: str
    schema: str
    keys: tuple[str, ...]
    bucketed_by: str | None = None

    def open(self, spark: SparkSession, output_dir: str) -> KeyedTable:
        """Open the table in a job's output directory."""
        return KeyedTable(
            spark, f"{output_dir}/{self.name}", self.schema, self.keys, self.bucketed_by
        )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.open(spark, output_dir).read()

    def maintain(
        self,
        updates: DataFrame,
        output_dir: str,
        interval: str | None = None,
        derived: Mapping["LiveTable", Callable[[DataFrame], DataFrame]] | None = None,
    ) -> DataFrame:
        """Upsert the changed rows from each micro-batch of ``updates`` and return the table.

        ``derived`` maps each downstream table to a function that computes its updates from those rows.
        Writes are idempotent: the table version is the batch id, so a batch replayed after a restart is written once.
        """
        spark = updates.sparkSession
        table = self.open(spark, output_dir)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if table.version < batch_id:
                table.upsert(batch, batch_id)
            else:
                # Force evaluation: the state store only advances if the batch is computed.
                batch.write.format("noop").mode("append").save()
            for live_table, compute_updates in (derived or {}).items():
                derived_table = live_table.open(spark, output_dir)
                if derived_table.version < batch_id:
                    derived_table.upsert(
                        compute_updates(table.written(batch_id)), batch_id
                    )

        writer = updates.writeStream.outputMode("update").foreachBatch(write_batch)
        run(spark, writer, table.path, interval, must_resume=table.version >= 0)
        return table.read()
