"""Corpus table schemas and loading, and the held-out split that must be excluded from training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit
from pyspark.sql.types import ArrayType, StructField, StructType

from beatbook.sources import filesystem

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_SMALL_FILE_BYTES = 64 * 2**20
_BYTES_PER_TASK = 2**20


def _cast_to_schema_type(df: DataFrame, field: StructField) -> Column:
    """Cast the column to its declared type, or return null if it is missing. Arrays keep their stored precision."""
    if field.name not in df.columns:
        return lit(None).cast(field.dataType).alias(field.name)
    column = col(field.name)
    return (
        column
        if isinstance(df.schema[field.name].dataType, ArrayType)
        else column.cast(field.dataType)
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and conform it to its schema in ``SCHEMAS``.

    A table stored as a single small file is repartitioned across cores, since Spark would process it in one task.
    """
    path = f"{data_dir}/{name}.parquet"
    raw_df = spark.read.parquet(path)
    file_bytes = filesystem.file_size(spark, path)
    df = raw_df.select(
        [
            _cast_to_schema_type(raw_df, field)
            for field in StructType.fromDDL(SCHEMAS[name])
        ]
    )
    if file_bytes is None or not 2 * _BYTES_PER_TASK <= file_bytes <= _SMALL_FILE_BYTES:
        return df
    return df.repartition(
        min(file_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism)
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% evaluation split. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
