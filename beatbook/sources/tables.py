"""Readers for the tables in a data directory. Each table is a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from beatbook.sources import filesystem
from beatbook.sources.schemas import TABLE_TYPES, to_ddl

MAX_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its schema from ``TABLE_TYPES``."""
    return spark.read.schema(to_ddl(TABLE_TYPES[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def create_stream_reader(
    spark: SparkSession, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Create a stream reader that limits micro-batches to about ``max_batch_bytes``, with at least one file each.

    Files of any age are accepted. By default, Spark ignores new files whose timestamp is over a week old.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )


def stream_folder(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, using the schema of ``table_name``."""
    return (
        create_stream_reader(spark, max_batch_bytes)
        .schema(to_ddl(TABLE_TYPES[table_name]))
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream. The path is a glob because Spark only streams from directories and glob patterns."""
    return stream_folder(spark, f"{data_dir}/{{{table_name}.parquet}}", table_name)


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each table found in ``data_dir`` as a temporary view and return the view names."""
    existing_names = filesystem.child_names(spark, data_dir)
    table_names = [name for name in TABLE_TYPES if f"{name}.parquet" in existing_names]
    for name in table_names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return table_names
