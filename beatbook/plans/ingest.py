"""Jobs that ingest incidents from CSV exports and export them to downstream systems."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, length, lit, xxhash64

from beatbook.functions.rates import count_where, sum_or_zero
from beatbook.learning.prepare import with_model_columns
from beatbook.quality.csv_audit import find_malformed_lines
from beatbook.session import run_in_parallel
from beatbook.sources.output import FORMATS, OutputFolder


def ingest(records: DataFrame, output: OutputFolder) -> DataFrame:
    """Add the model columns to the records and write them to the ``incidents`` table."""
    return output.write("incidents", with_model_columns(records))


def quarantine(lines: DataFrame, output: OutputFolder) -> DataFrame:
    """Write malformed export lines and their failure reasons to the ``quarantine`` table."""
    malformed_lines = find_malformed_lines(lines).select(
        "line_id", "file_name", "reason", "bad_column", "line_text"
    )
    return output.write("quarantine", malformed_lines)


def compute_control_totals(incidents: DataFrame) -> DataFrame:
    """Compute yearly control totals that detect lost rows, truncated text, and null/empty string mix-ups.

    Rows are identified by ``incident_id`` and ``updated_at``. Grouping by a hash of all columns keeps the text
    columns out of the shuffle and reveals duplicates of a row that have diverged.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*incidents.columns, *map(isnull, incidents.columns))
    is_empty = (col("location_description") == "").alias("is_empty")
    n_chars = length("description").alias("n_chars")
    return (
        incidents.groupBy(
            "incident_id",
            "updated_at",
            row_hash,
            "incident_year",
            "arrest",
            is_empty,
            n_chars,
        )
        .agg(count("*").alias("copies"))
        .groupBy("incident_year")
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("distinct_rows"),
            count_where(col("arrest"), "copies").alias("arrests"),
            count_where(isnull("is_empty"), "copies").alias("null_locations"),
            count_where(col("is_empty"), "copies").alias("empty_locations"),
            sum_or_zero(col("copies") * col("n_chars")).alias("description_chars"),
        )
    )


def export_incidents(incidents: DataFrame, output_dir: str) -> DataFrame:
    """Write the incidents in every format, partitioned by year, and return the control totals of each export.

    The data is rebalanced by year once, splitting large years across tasks. The text formats are
    then written from the Parquet output, whose files already hold one year each.
    """
    spark = incidents.sparkSession

    def write_format(file_format: str, df: DataFrame) -> DataFrame:
        return OutputFolder(spark, output_dir, file_format).write(
            file_format, df, ["incident_year"]
        )

    parquet_df = write_format(FORMATS[0], incidents.hint("rebalance", "incident_year"))
    exports = [
        parquet_df,
        *run_in_parallel(
            spark,
            lambda file_format: write_format(file_format, parquet_df),
            FORMATS[1:],
        ),
    ]
    totals = [
        compute_control_totals(export_df).select(
            lit(file_format).alias("file_format"), "*"
        )
        for file_format, export_df in zip(FORMATS, exports, strict=True)
    ]
    return reduce(DataFrame.union, totals)
