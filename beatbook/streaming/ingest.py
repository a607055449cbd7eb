"""Streaming ingestion of CSV exports. Each file is loaded exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from beatbook.functions.dates import parse_timestamp
from beatbook.learning.prepare import is_complete, with_model_columns
from beatbook.streaming.runner import append


def load_files(
    records: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Append streamed records to the ``landed_incidents`` table and return per-file ingestion statistics."""
    table = append(
        with_model_columns(records), output_dir, "landed_incidents", interval
    )
    return (
        table.withColumn("occurred_at", parse_timestamp(col("date_text")))
        .groupBy("file_name")
        .agg(
            count("*").alias("records"),
            count_if(is_complete()).alias("complete_records"),
            count_if("arrest").alias("arrests"),
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
        )
    )
