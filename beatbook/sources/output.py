"""Job output: named Parquet, CSV or JSON tables that round-trip losslessly."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatbook.session import run_in_parallel

log = logging.getLogger(__name__)

FORMATS = ("parquet", "csv", "json")

# By default, Spark truncates timestamps to milliseconds in text formats.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_DIALECT = {**_TIMESTAMP_OPTIONS, "header": True, "escape": '"', "lineSep": "\n"}

_WRITE_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Multiline CSV files aren't splittable (one task reads each file), so cap their size.
        "maxRecordsPerFile": 1_000_000,
    },
}
_READ_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        "charToEscapeQuoteEscaping": '"',
        # Nulls are written as empty fields and empty strings as "". The reader only distinguishes them if
        # nullValue is a sentinel that never occurs in the data.
        "nullValue": uuid.uuid4().hex,
    },
}


@dataclass(frozen=True)
class OutputFolder:
    """A folder of named tables. Writing to an existing table overwrites it without affecting the rest of the folder."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(
                f"Unknown format {self.file_format!r}; choose from {FORMATS}."
            )

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the table ``name`` with an explicit schema."""
        reader = self.spark.read.format(self.file_format).options(
            **_READ_OPTIONS[self.file_format]
        )
        return reader.schema(schema).load(self._table_path(name)).select(*schema.names)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as the table ``name`` and return a DataFrame backed by the written files."""
        df.write.save(
            self._table_path(name),
            format=self.file_format,
            mode="overwrite",
            partitionBy=list(partition_by),
            partitionOverwriteMode="static",
            **_WRITE_OPTIONS[self.file_format],
        )
        log.info("Wrote %s", self._table_path(name))
        return self.read(name, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several small tables concurrently and return DataFrames backed by the written files."""
        written_dfs = run_in_parallel(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs, strict=True))

    def _table_path(self, name: str) -> str:
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a table name.")
        return f"{self.path}/{name}"
