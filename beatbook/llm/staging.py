"""Staging of corpus-sized intermediate results with a minimal storage footprint."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from beatbook.session import overridden
from beatbook.workspace import MAX_BROADCAST_BYTES, staged

_COMPACT_WRITE = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and have Spark clean up the upstream shuffle files immediately."""
    with overridden(rows.sparkSession, _COMPACT_WRITE):
        return staged(rows)


def stage_for_join(rows: DataFrame, row_bytes: Column) -> DataFrame:
    """Stage results for a subset of documents before joining them to the full corpus.

    The rows are broadcast if their measured size allows, which avoids shuffling the texts. Otherwise the join
    shuffles the texts once, and adaptive query execution splits skewed keys.
    """
    rows = materialize(rows)
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(rows) if total_bytes <= MAX_BROADCAST_BYTES else rows
