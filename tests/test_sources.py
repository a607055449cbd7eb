"""Tests for file sources and sinks. The edge-case strings are synthetic test data."""

import itertools
import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from beatbook import workspace
from beatbook.catalog import QUERIES
from beatbook.learning.prepare import filter_complete_rows
from beatbook.session import create_small_dataframe
from beatbook.sources import bucketed, filesystem, line_archive, synthetic
from beatbook.sources.csv_export import read_export, read_header
from beatbook.sources.keyed_table import KeyedTable
from beatbook.sources.output import FORMATS, OutputFolder
from beatbook.sources.schemas import INCIDENT_TYPES, TABLE_TYPES, to_ddl
from tests.helpers import (
    collect_sorted,
    assert_same_rows,
    run_duckdb,
    get_query_plan,
    get_reference_sql,
    write_tables,
)

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.mark.parametrize("file_format", FORMATS)
def test_values_round_trip_in_every_format(spark, tmp_path, file_format):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product('a", \\\n\r#\t\0', repeat=length)
    ]
    texts += [None, "NULL", "\\N", "﻿", "地\U0001f6b2", "first", "x" * 100_000]
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
        None,
    ]
    rows = [(text, i, timestamps[i % 4], text) for i, text in enumerate(texts)]
    df = create_small_dataframe(
        spark, rows, "first string, number int, time timestamp_ntz, last string"
    )
    written_df = OutputFolder(spark, str(tmp_path), file_format).write("copy", df)
    assert [tuple(row) for row in written_df.orderBy("number").collect()] == rows


def test_overwrite_replaces_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    output = OutputFolder(spark, str(tmp_path))
    output.write(
        "pairs",
        create_small_dataframe(spark, [("a", 1), ("b", None)], KEY_VALUE_SCHEMA),
        ["value"],
    )
    assert collect_sorted(
        output.write(
            "pairs",
            create_small_dataframe(spark, [("c", 3)], KEY_VALUE_SCHEMA),
            ["value"],
        )
    ) == [("c", 3)]
    assert (tmp_path / "notes.txt").read_text() == "keep"
    for invalid_name in ("", "..", "a/b"):
        with pytest.raises(ValueError, match="not a table name"):
            output.write(invalid_name, spark.range(1))


def test_restore_files_concatenates_sorted_parts_with_header_first(
    spark, tmp_path, configure, monkeypatch
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        }
    )
    monkeypatch.setattr(line_archive, "scratch_dir", lambda *_: str(tmp_path / "parts"))
    partition_dirs = {
        "big.csv": "file_name=big.csv",
        "a b/c%41.csv": "file_name=a b%2Fc%2541.csv",
    }
    lines = [
        (-i, name, "ID,Case Number") for i, name in enumerate(partition_dirs, start=1)
    ]
    lines += [
        (3 * i, list(partition_dirs)[i % 5 == 0], f"line {i}") for i in range(500)
    ]
    lines_df = create_small_dataframe(
        spark,
        random.Random(1).sample(lines, len(lines)),
        to_ddl(TABLE_TYPES["incident_csv"]),
    )
    delivery_dir = (
        Path(line_archive.restore_files(lines_df, str(tmp_path))) / "delivery=0"
    )
    assert (
        len(
            list(
                (tmp_path / "parts" / "lines" / partition_dirs["big.csv"]).glob(
                    "part-*"
                )
            )
        )
        > 5
    )
    for name, partition_dir in partition_dirs.items():
        (file,) = (delivery_dir / partition_dir).iterdir()
        assert file.read_text().splitlines() == [
            text for _, file_name, text in lines if file_name == name
        ]


def test_csv_jobs_read_first_14_of_100000_fields(spark, tmp_path):
    record = (
        '1,C,01/02/2024 03:04:05 PM,B,THEFT,"a ""b"",'
        + "," * 30_000
        + '","L, M",true,false,007,1,2,2024,'
    )
    record += "01/03/2024 01:00:00 AM"

    def write_archive(name, line):
        return write_tables(
            tmp_path / name,
            incident_csv=[{"line_id": 1, "file_name": "f", "line_text": line}],
        )

    baseline_dir = write_archive("plain", record)
    wide_dir = write_archive("wide", record + ',"x,y",' * 49_993)
    for name in (
        "ingest_incident_csv",
        "incident_analytics_report",
        "stream_csv_ingest",
    ):
        assert_same_rows(
            QUERIES[name](spark, wide_dir),
            run_duckdb(baseline_dir, get_reference_sql(name)),
        )


def test_read_export_maps_columns_by_header(spark, tmp_path):
    path = tmp_path / "wide.csv"
    path.write_text(
        '﻿Year,Ward No.,Primary Type,District,Arrest\r\n2021,9,"A, B",004,TRUE\r\n',
        encoding="utf-8",
    )
    records_df = read_export(spark, str(path), read_header(spark, str(path)))
    assert dict(records_df.dtypes) == INCIDENT_TYPES
    assert collect_sorted(
        records_df.select(
            "incident_year", "primary_type", "district", "arrest", "block"
        )
    ) == [(2021, "A, B", 4, True, None)]


def test_keyed_table_upserts_match_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=3)
    expected = {}
    rng = random.Random(2)
    assert (table.version, table.read().count()) == (-1, 0)
    for version in range(8):
        updates = {
            key: rng.choice([None, version])
            for key in rng.sample([None, "", "a", "b", "c"], rng.randrange(4))
        }
        table.upsert(
            create_small_dataframe(spark, list(updates.items()), KEY_VALUE_SCHEMA),
            version,
        )
        expected |= updates
        assert (table.version, dict(table.written(version).collect())) == (
            version,
            updates,
        )
        assert sorted(map(tuple, table.read().collect()), key=repr) == sorted(
            expected.items(), key=repr
        )
    table.compact()
    assert (
        dict(spark.read.parquet(str(tmp_path / "snapshot-00000007")).collect())
        == expected
    )
    active_dirs = {str(path) for path in tmp_path.iterdir() if path.is_dir()} - set(
        table.obsolete_folders()
    )
    assert {Path(folder).name for folder in active_dirs} == {
        "changes-00000007",
        "snapshot-00000007",
    }


def test_small_changes_are_merged_without_rewriting_snapshot(
    spark, tmp_path, stop_before_commit
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        compact_after=2,
        rewrite_share=1000,
    )
    table.upsert(
        create_small_dataframe(
            spark, [("a", 0), ("b", 0), ("c", 0), (None, 0)], KEY_VALUE_SCHEMA
        ),
        0,
    )
    for version, key in enumerate(["a", None], 1):
        table.upsert(
            create_small_dataframe(spark, [(key, version)], KEY_VALUE_SCHEMA), version
        )
    stop_before_commit("merged-00000003")
    with pytest.raises(InterruptedError):
        table.upsert(create_small_dataframe(spark, [("a", 3)], KEY_VALUE_SCHEMA), 3)
    assert (table.version, collect_sorted(table.read())) == (
        3,
        [(None, 2), ("a", 3), ("b", 0), ("c", 0)],
    )

    table.upsert(create_small_dataframe(spark, [("b", 4)], KEY_VALUE_SCHEMA), 4)
    assert collect_sorted(table.read()) == [(None, 2), ("a", 3), ("b", 4), ("c", 0)]
    assert collect_sorted(table.written(4)) == [("b", 4)]
    active_dirs = {str(path) for path in tmp_path.iterdir() if path.is_dir()} - set(
        table.obsolete_folders()
    )
    assert {Path(folder).name for folder in active_dirs} == {
        "snapshot-00000000",
        "changes-00000004",
        "merged-00000004",
    }


def test_current_version_is_resolved_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    table.upsert(create_small_dataframe(spark, [("a", 0)], KEY_VALUE_SCHEMA), 0)
    with monkeypatch.context() as patch:
        patch.delattr(filesystem, "child_names")
        for version in range(1, 4):
            table.upsert(
                create_small_dataframe(spark, [("b", version)], KEY_VALUE_SCHEMA),
                version,
            )
        assert (table.version, collect_sorted(table.read())) == (
            3,
            [("a", 0), ("b", 3)],
        )
    # Truncate the manifest to simulate a read during an in-progress write.
    (tmp_path / "_MANIFEST").write_text("[[2, ")
    assert (table.version, collect_sorted(table.read())) == (3, [("a", 0), ("b", 3)])


@pytest.mark.parametrize("max_listed", [1, 100], ids=["by range", "by list"])
def test_lookup_returns_latest_rows_for_arbitrary_string_keys(
    spark, tmp_path, monkeypatch, max_listed
):
    monkeypatch.setattr(bucketed, "MAX_LISTED_VALUES", max_listed)
    table = KeyedTable(
        spark, str(tmp_path / "it's here"), KEY_VALUE_SCHEMA, ["key"], bucketed_by="key"
    )
    table.upsert(
        create_small_dataframe(
            spark,
            [(key, 0) for key in ("", "a", "b", "it's \\ ${x}", "地")],
            KEY_VALUE_SCHEMA,
        ),
        0,
    )
    table.upsert(
        create_small_dataframe(spark, [("a", 1), ("b", 1), ("c", 1)], KEY_VALUE_SCHEMA),
        1,
    )
    expected = [("", 0), ("a", 1), ("c", 1), ("it's \\ ${x}", 0), ("地", 0)]
    assert (
        collect_sorted(
            table.lookup(
                create_small_dataframe(
                    spark, [*expected, ("a", 2), ("d", 2), (None, 2)], KEY_VALUE_SCHEMA
                )
            )
        )
        == expected
    )


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(create_small_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA), 0)
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(
            spark.range(1).select(
                lit("a").alias("key"), raise_error("stopped").cast("int")
            ),
            1,
        )
    create_small_dataframe(spark, [("half", 0)], KEY_VALUE_SCHEMA).write.mode(
        "append"
    ).parquet(str(tmp_path / "changes-00000001"))
    assert (table.version, collect_sorted(table.read())) == (0, [("a", 1)])
    table.upsert(create_small_dataframe(spark, [("a", 2)], KEY_VALUE_SCHEMA), 1)
    assert collect_sorted(table.read()) == [("a", 2)]
    with pytest.raises(ValueError, match="already at version 1"):
        table.upsert(create_small_dataframe(spark, [("a", 3)], KEY_VALUE_SCHEMA), 1)


def test_synthetic_incidents_match_configured_probabilities(spark):
    incidents_df = synthetic.generate_incidents(spark, 40_000)
    assert dict(incidents_df.dtypes) == INCIDENT_TYPES
    pdf = (
        filter_complete_rows(incidents_df)
        .select("primary_type", "hour", "domestic", "district", "label")
        .toPandas()
    )
    assert len(pdf) == 40_000
    assert (set(pdf["hour"]), set(pdf["district"])) == (
        set(range(24)),
        set(range(1, 26)),
    )
    assert pdf["domestic"].mean() == pytest.approx(0.15, abs=0.01)
    is_night = pdf["hour"].between(2, 5)
    base_rates = (
        pdf[~pdf["domestic"] & ~is_night].groupby("primary_type")["label"].mean()
    )
    assert base_rates.to_dict() == pytest.approx(
        synthetic.ARREST_PROBABILITIES, abs=0.04
    )
    is_battery = pdf["primary_type"] == "BATTERY"
    assert pdf[is_battery & pdf["domestic"] & ~is_night][
        "label"
    ].mean() == pytest.approx(0.5, abs=0.08)
    assert pdf[is_battery & ~pdf["domestic"] & is_night][
        "label"
    ].mean() == pytest.approx(0.2, abs=0.06)


def test_synthetic_rows_depend_only_on_id_and_seed(spark):
    baseline_rows = synthetic.generate_incidents(spark, 20).collect()
    assert (
        baseline_rows
        == synthetic.generate_incidents(spark, 500).where("incident_id < 20").collect()
    )
    assert baseline_rows != synthetic.generate_incidents(spark, 20, seed=1).collect()


def test_lookup_is_broadcast_only_below_size_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = create_small_dataframe(spark, [("k" * 500, 1)], KEY_VALUE_SCHEMA)
    for max_bytes, is_broadcast in ((1000, True), (100, False)):
        joined_df = lookup_df.select("key").join(
            workspace.broadcast_if_small(lookup_df, max_bytes), "key"
        )
        assert ("Broadcast" in get_query_plan(joined_df), joined_df.count()) == (
            is_broadcast,
            1,
        )


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert workspace.scratch_dir(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(cluster_session)
