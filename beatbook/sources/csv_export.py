"""Read bulk incident CSV exports, parsing one record per line permissively into typed columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, replace, url_decode

from beatbook.functions.csv_text import strict_cast, is_data_line, parse_csv_fields
from beatbook.sources.schemas import EXPORT_HEADER, INCIDENT_TYPES, to_ddl
from beatbook.sources.tables import MAX_BATCH_BYTES, create_stream_reader


def parse_lines(
    lines_df: DataFrame, header: Sequence[str] = EXPORT_HEADER
) -> DataFrame:
    """Parse the ``line_text`` column and replace it with the typed incident columns.

    Blank lines and header lines are dropped wherever they appear; every other line produces a record. Fields
    that are missing, empty or invalid for their type become null. ``header`` lists the field names in file order:
    unknown names are ignored, and columns missing from it are null.
    """
    passthrough_columns = [name for name in lines_df.columns if name != "line_text"]
    line = col("line_text")
    fields = parse_csv_fields(line, to_ddl(dict.fromkeys(header, "string")))
    # A generator parses each line once; a projection would be inlined into every downstream filter.
    raw_df = lines_df.filter(is_data_line(line, header[0])).select(
        *passthrough_columns, inline(array(fields))
    )
    typed_columns = [
        (
            strict_cast(col(header_name), data_type)
            if header_name in header
            else lit(None).cast(data_type)
        ).alias(name)
        for header_name, (name, data_type) in zip(
            EXPORT_HEADER, INCIDENT_TYPES.items(), strict=True
        )
    ]
    return raw_df.select(*passthrough_columns, *typed_columns)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Read the column names from the header line, for exports with extra or reordered columns."""
    return spark.read.csv(
        path, header=True, escape='"', recursiveFileLookup=True
    ).columns


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of any export with their original header names, for SQL that depends on those names.

    Schema inference requires an extra pass over the files.
    """
    return spark.read.csv(
        path, header=True, inferSchema=True, escape='"', recursiveFileLookup=True
    )


def read_export(
    spark: SparkSession, path: str, header: Sequence[str] = EXPORT_HEADER
) -> DataFrame:
    """Read records from a CSV file, or recursively from a folder. Large files are read in parallel."""
    return parse_lines(
        spark.read.text(path, recursiveFileLookup=True).toDF("line_text"), header
    )


def stream_export(
    spark: SparkSession, folder: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream records from CSV files arriving in ``folder``, each with its source ``file_name``."""
    lines_df = create_stream_reader(spark, max_batch_bytes).text(folder)
    # Spark returns a URI-encoded name where "+" is literal, so escape it before URL decoding.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return parse_lines(
        lines_df.select(file_name, "value").toDF("file_name", "line_text")
    )
