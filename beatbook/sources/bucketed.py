"""Read and write Parquet folders that are bucketed and sorted by one column.

Joins on that column avoid shuffling the data, and filters on it benefit from bucket pruning. Spark only gets
bucketing metadata from the catalog, so an external table is registered temporarily to plan each write or scan.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from beatbook.sources import filesystem

BUCKET_BYTES = 128 * 2**20
MAX_LISTED_VALUES = 10_000

_LAYOUT_FILE = "_BUCKETS"


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"beatbook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _sql_literal(value: int | str) -> str:
    return (
        f"CAST(X'{value.encode().hex()}' AS STRING)"
        if isinstance(value, str)
        else f"{value:d}"
    )


def write(rows: DataFrame, folder: str, column: str, expected_bytes: int = 0) -> None:
    """Write one file per bucket, with as many buckets as shuffle partitions, or more for large ``expected_bytes``."""
    spark = rows.sparkSession
    shuffle_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_buckets = min(
        max(shuffle_partitions, expected_bytes // BUCKET_BYTES), max_buckets
    )
    with _temporary_table(spark) as table_name:
        writer = (
            rows.repartition(n_buckets, column)
            .write.bucketBy(n_buckets, column)
            .sortBy(column)
        )
        writer.saveAsTable(
            table_name,
            format="parquet",
            mode="overwrite",
            path=filesystem.qualify_path(spark, folder),
        )
    filesystem.write_json(spark, f"{folder}/{_LAYOUT_FILE}", n_buckets)


def get_bucket_count(spark: SparkSession, folder: str) -> int | None:
    """Return the number of buckets, or None if the folder was not created by :func:`write`."""
    return filesystem.read_json(spark, f"{folder}/{_LAYOUT_FILE}")


def read(spark: SparkSession, folder: str, schema: str, column: str) -> DataFrame:
    """Read a Parquet folder, as a bucketed table if it was created by :func:`write`."""
    n_buckets = get_bucket_count(spark, folder)
    if n_buckets is None:
        return spark.read.schema(schema).parquet(folder)
    location = (
        filesystem.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def build_pushdown_filter(rows: DataFrame, column: str) -> Column:
    """Build a data-skipping predicate that matches every non-null value of an integer or string column.

    Up to ``MAX_LISTED_VALUES`` distinct values become an IN list, which enables bucket pruning. More would hit most
    buckets anyway, so a min/max range is used instead, which skips Parquet pages in the sorted files.
    """
    values_df = rows.select(column).filter(col(column).isNotNull())
    distinct_rows = values_df.distinct().take(MAX_LISTED_VALUES + 1)
    if len(distinct_rows) > MAX_LISTED_VALUES:
        return col(column).between(*values_df.agg(F.min(column), F.max(column)).first())
    return (
        expr(
            f"{column} IN ({', '.join(_sql_literal(row[0]) for row in distinct_rows)})"
        )
        if distinct_rows
        else lit(False)
    )
