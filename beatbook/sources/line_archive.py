"""Restore CSV files from an archive of export lines (``line_id``, ``file_name``, ``line_text``)."""

import re
import shutil
import uuid
from collections.abc import Iterator
from itertools import count, takewhile

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    length,
    lit,
    sort_array,
    split,
    struct,
)

from beatbook.operators.columns import ensure_columns
from beatbook.session import overridden
from beatbook.sources import filesystem
from beatbook.sources.csv_export import parse_lines
from beatbook.sources.tables import create_stream_reader
from beatbook.workspace import broadcast_if_small, scratch_dir

RESTORED_FILE = "lines.csv"

_RESTORED_LAYOUT = "value string, delivery int, file_name string"


def unpack_lines(lines_df: DataFrame, work_dir: str) -> str:
    """Write the lines as CSV files with their existing partitioning (no shuffle) and return the output folder.

    Each line is a self-contained record, so this is sufficient for any job that doesn't need the source file name.
    """
    folder = f"{work_dir}/export_lines"
    lines_df.select("line_text").write.text(folder)
    return folder


def restore_files(lines_df: DataFrame, work_dir: str) -> str:
    """Restore the original files not yet present in ``work_dir`` and return the output folder.

    Each call adds a ``delivery=N`` partition. Within it, each ``file_name`` gets a subfolder with a single file in
    ``line_id`` order, regardless of size. The lines are range-partitioned, sorted and written in parallel, and the
    executors then concatenate the part files for each file name.
    """
    spark = lines_df.sparkSession
    folder = f"{work_dir}/export_files"
    delivery_paths = (f"{folder}/delivery={delivery_no}" for delivery_no in count())
    committed_paths = list(
        takewhile(lambda path: filesystem.is_committed(spark, path), delivery_paths)
    )
    if committed_paths:
        restored_df = _list_files(spark, folder, committed_paths)
        lines_df = lines_df.join(
            broadcast_if_small(_normalize_file_names(restored_df).select("file_name")),
            "file_name",
            "left_anti",
        )

    staging_path = f"{scratch_dir(spark, 'parts')}/lines"
    lines_df.orderBy("file_name", "line_id").select(
        "file_name", "line_text"
    ).write.partitionBy("file_name").text(staging_path)
    delivery_path = f"{folder}/delivery={len(committed_paths)}"
    _concatenate_parts(
        _list_files(spark, staging_path, [staging_path]),
        filesystem.qualify_path(spark, delivery_path),
    )
    filesystem.commit(spark, delivery_path)
    return folder


def stream_restored(spark: SparkSession, folder: str) -> DataFrame:
    """Stream records from the files :func:`restore_files` writes to ``folder``, each with its ``file_name``."""
    lines_df = _normalize_file_names(
        create_stream_reader(spark).schema(_RESTORED_LAYOUT).text(folder)
    )
    return parse_lines(lines_df.select("file_name", col("value").alias("line_text")))


def _normalize_file_names(restored_df: DataFrame) -> DataFrame:
    # Spark reads an empty-string partition value back as null.
    return restored_df.fillna("", ["file_name"])


def _list_files(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """List the ``path`` and ``file_name`` of the files under ``folders`` without opening them."""
    with overridden(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        files_df = spark.read.format("binaryFile").load(folders, basePath=root)
    return ensure_columns(files_df, {"file_name": lit("")}).select("path", "file_name")


def _concatenate_parts(parts_df: DataFrame, target: str) -> None:
    """Concatenate each folder's part files into a single file in a folder of the same name under ``target``."""

    def resolve_path(path: str) -> tuple[FileSystem, str]:
        scheme, authority, uri_path = re.fullmatch(
            r"(\w+):(?://([^/]*))?(/.*)", path, re.DOTALL
        ).groups("")
        fs, root = FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        )
        return fs, root.rstrip("/") + uri_path

    def merge_part_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                target_fs, folder = resolve_path(f"{target}/{row['folder']}")
                target_fs.create_dir(folder)
                # Readers skip the hidden temp file, so they never see partial output, even if the task is retried.
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                with target_fs.open_output_stream(temp_path) as output_stream:
                    for source_fs, path in map(resolve_path, row["paths"]):
                        with source_fs.open_input_stream(path) as input_stream:
                            shutil.copyfileobj(input_stream, output_stream, 2**22)
                target_fs.move(temp_path, f"{folder}/{RESTORED_FILE}")
            yield batch.select(["folder"])

    # Part numbers follow range partition order. Sort by length first so that longer numbers come last.
    sorted_paths = sort_array(collect_list(struct(length("path"), "path")))[
        "path"
    ].alias("paths")
    folders_df = parts_df.groupBy(
        element_at(split("path", "/"), -2).alias("folder")
    ).agg(sorted_paths)
    # The rows are tiny but expensive to process, so repartition explicitly to stop AQE from coalescing partitions.
    repartitioned_df = folders_df.repartition(
        parts_df.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned_df.mapInArrow(merge_part_files, "folder string").write.format(
        "noop"
    ).mode("append").save()
